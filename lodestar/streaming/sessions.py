"""Visits of users, built while their events arrive in any order.

The stream keeps the distinct events of each user and short stretch of time in
its state and writes every changed stretch as one or two runs of events. A visit
is made of neighbouring runs; they are put together when visits are read, so
an event that closes the gap between two visits changes one stretch only, and a
user with very many events is spread over many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.columns import ntz_micros
from lodestar.streaming import sinks
from lodestar.streaming.jobs import _start

GAP_MINUTES = 30
RUNS_SCHEMA = (
    "user_id BIGINT, stretch BIGINT, runs ARRAY<STRUCT<first: TIMESTAMP_NTZ, last: TIMESTAMP_NTZ, ids: ARRAY<BIGINT>>>"
)


def event_runs(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per user and stretch of twice the gap, the runs of events in it. A
    stretch has room for one gap, so for two runs at most."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", F.floor(ntz_micros("ts") / (2 * gap_minutes * 60_000_000)).alias("stretch"), F.struct("ts", "event_id").alias("e")
    )
    found = known.groupBy("user_id", "stretch").agg(F.array_sort(F.collect_set("e")).alias("e"))
    places = F.sequence(F.lit(1), F.greatest(F.size("e") - 1, F.lit(1)))
    after_gap = F.filter(places, lambda i: F.get("e", i)["ts"] > F.get("e", i - 1)["ts"] + gap)
    first = F.coalesce(F.get(after_gap, 0), F.size("e"))

    def run(part: Column) -> Column:
        ids = F.array_distinct(F.filter(F.transform(part, lambda e: e["event_id"]), lambda i: i.isNotNull()))
        return F.struct(F.element_at(part, 1)["ts"].alias("first"), F.element_at(part, -1)["ts"].alias("last"), ids.alias("ids"))

    parts = F.array(F.slice("e", F.lit(1), first), F.slice("e", first + 1, F.size("e") - first))
    return found.select("user_id", "stretch", F.transform(F.filter(parts, lambda p: F.size(p) > 0), run).alias("runs"))


def start_sessions(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes the changed stretches of each micro-batch to the changelog table at
    ``out``. Events count however late they are, so the state keeps them all."""
    writer = event_runs(events).writeStream.outputMode("update").foreachBatch(lambda df, epoch: sinks.write_epoch(df, out, epoch))
    return _start(writer, checkpoint, available_now)


def sessions(runs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits made of runs: user_id, session_start, session_end, n_events (distinct event_ids)."""
    by_user = Window.partitionBy("user_id").orderBy("first")
    opens = F.lag("last").over(by_user) + F.expr(f"INTERVAL {gap_minutes} MINUTES") < F.col("first")
    placed = (
        runs.select("user_id", F.inline("runs"))
        .withColumn("opens", F.coalesce(opens, F.lit(True)))
        .withColumn("session_start", F.last(F.when(F.col("opens"), F.col("first")), ignorenulls=True).over(by_user))
    )
    return placed.select("user_id", "session_start", "last", F.explode_outer("ids").alias("id")).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count_distinct("id").alias("n_events")
    )


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    return sessions(sinks.read_changelog(spark, out, RUNS_SCHEMA, ["user_id", "stretch"]))
