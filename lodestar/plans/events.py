"""Jobs over ``events``: what users do, in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import ntz_micros
from lodestar.sources import reports
from lodestar.sources.tables import read_table
from lodestar.workspace import run_folder

DAY = 86_400_000_000


def funnel(events: DataFrame, steps: tuple[str, str, str] = ("view", "click", "purchase"), within: int = DAY) -> DataFrame:
    """How far each user gets through three steps within a time (microseconds)
    after the first: user_id, steps_reached and started_at, the start of the
    earliest attempt that gets so far. Events at the same time don't follow
    each other.

    An attempt looks ahead by ``within`` at most. Events are dealt by user and
    stretch of that length, later steps also to the stretch before theirs, so
    a user with very many events is spread over many tasks."""
    first, second, third = steps
    known = events.where(F.col("event_type").isin(*steps)).where("user_id IS NOT NULL AND ts IS NOT NULL")
    known = known.select("user_id", "ts", "event_type", ntz_micros("ts").alias("at")).distinct()
    own = F.floor(F.col("at") / within)
    dealt = known.withColumn("stretch", F.explode(F.when(F.col("event_type") == first, F.array(own)).otherwise(F.array(own - 1, own))))
    # in descending order, what comes before a row is later than it
    later = Window.partitionBy("user_id", "stretch").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    is_second, is_third = F.col("event_type") == second, F.col("event_type") == third
    chained = dealt.withColumn("then", F.min(F.when(is_third, F.col("at"))).over(later))
    attempts = chained.select(
        "*", F.min(F.when(is_second, F.col("at"))).over(later).alias("second"), F.min(F.when(is_second, F.col("then"))).over(later).alias("third")
    ).where(F.col("event_type") == first)
    end = F.col("at") + within
    reached = F.when(F.col("third") <= end, 3).when(F.col("second") <= end, 2).otherwise(1)
    best = F.max(F.struct(reached.alias("steps"), (-F.col("at")).alias("early"), "ts")).alias("best")
    return attempts.groupBy("user_id").agg(best).select("user_id", F.col("best.steps").alias("steps_reached"), F.col("best.ts").alias("started_at"))


def users_per_step(reached: DataFrame) -> DataFrame:
    """How many users reached each step: step, n_users. A user who reached the third also reached the others."""
    return reached.select(F.explode(F.sequence(F.lit(1), "steps_reached")).alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias("n_users"))


def purchase_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """The funnel from view to purchase; the users of each step are written beside it."""
    folder = run_folder(spark, "purchase_funnel")
    reached = spark.read.parquet(reports.write_table(funnel(read_table(spark, tables, "events")), folder, "users"))
    reports.write_table(users_per_step(reached), folder, "steps")
    return reached


# --- reference SQL (DuckDB dialect) over the raw ``events`` table ---

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, ts, event_type AS kind FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
, a AS (SELECT v.u, v.ts, CASE WHEN count(p.ts) > 0 THEN 3 WHEN count(c.ts) > 0 THEN 2 ELSE 1 END AS steps
  FROM e v LEFT JOIN e c ON c.u = v.u AND c.kind = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOURS
  LEFT JOIN e p ON p.u = v.u AND p.kind = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOURS
  WHERE v.kind = 'view' GROUP BY ALL)
SELECT u AS user_id, CAST(max(steps) AS INT) AS steps_reached, arg_min(ts, (-steps, ts)) AS started_at FROM a GROUP BY u
"""
