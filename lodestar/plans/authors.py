"""Jobs over ``posts`` about who is active and who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.posts import ANSWER, QUESTION, posts
from lodestar.sources import reports
from lodestar.workspace import run_folder

#: Sketches of 2^14 registers: a standard error of 0.8 %, in at most 16 KB.
SKETCH_SIZE = 14
DAILY_AUTHORS = "day DATE, authors BINARY"


def add_daily_authors(p: DataFrame, store: str) -> None:
    """Append one summary of its authors for each UTC day of creationDate in ``p``.

    Nothing that is stored changes. Adding posts again, or more posts of a day that
    has a summary, gives the day another one; readers merge them."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("creationDate") / F.lit(86_400_000_000)).cast("int")).alias("day")
    known = p.where("ownerUserId IS NOT NULL AND creationDate IS NOT NULL")
    known.groupBy(day).agg(F.hll_sketch_agg("ownerUserId", SKETCH_SIZE).alias("authors")).write.mode("append").parquet(store)


def authors_between(spark: SparkSession, store: str, first: str, last: str) -> DataFrame:
    """An estimate of the distinct authors from one day to another, both included, as ``est_authors``."""
    days = spark.read.schema(DAILY_AUTHORS).parquet(store).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0)).cast("double").alias("est_authors"))


def rolling_authors(spark: SparkSession, store: str, days: int = 30) -> DataFrame:
    """For every stored day, an estimate of the distinct authors of the ``days`` days up to it.

    Each summary goes to the days whose range holds it: at most 16 KB times the
    number of days times ``days``, however many posts there are."""
    stored = spark.read.schema(DAILY_AUTHORS).parquet(store)
    sent = stored.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), F.date_add("day", F.col("later")).alias("day"), "authors"
    )
    merged = sent.groupBy("day").agg(F.min("later").alias("nearest"), F.hll_union_agg("authors").alias("authors"))
    return merged.where("nearest = 0").select("day", F.hll_sketch_estimate("authors").cast("double").alias("est_authors"))


def active_authors_rolling(spark: SparkSession, tables: str) -> DataFrame:
    """Daily summaries of all posts, and the authors of 30 days from them."""
    store = f"{run_folder(spark, 'daily_authors')}/days"
    add_daily_authors(posts(spark, tables), store)
    return rolling_authors(spark, store)


def user_answer_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Users in triangles of users who answer one another, with their links and triangles.

    Each link points from the user with fewer links to the one with more, so
    nobody points to more than the square root of twice the number of links,
    not even the user everybody is linked to. The users that both ends of a
    link point to close its triangles; each triangle is found once."""
    p = posts(spark, tables).where("ownerUserId IS NOT NULL")
    asked = p.where(F.col("postTypeId") == QUESTION).select(F.col("id").alias("parentId"), F.col("ownerUserId").alias("asker"))
    pairs = p.where(F.col("postTypeId") == ANSWER).select("parentId", "ownerUserId").distinct().join(asked.distinct(), "parentId")
    links = pairs.where("ownerUserId <> asker").select(F.least("ownerUserId", "asker").alias("a"), F.greatest("ownerUserId", "asker").alias("b")).distinct()
    folder = run_folder(spark, "answer_circles")
    links = spark.read.parquet(reports.write_table(links, folder, "links"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("user")).groupBy("user").agg(F.count(F.lit(1)).alias("n_links"))
    degrees = spark.read.parquet(reports.write_table(degrees, folder, "degrees"))

    ends = [degrees.select(F.col("user").alias(c), F.struct("n_links", "user").alias(f"{c}_rank")) for c in ("a", "b")]
    ranked = links.join(ends[0], "a").join(ends[1], "b")
    directed = ranked.select(F.least("a_rank", "b_rank")["user"].alias("low"), F.greatest("a_rank", "b_rank")["user"].alias("high"))
    directed = spark.read.parquet(reports.write_table(directed, folder, "directed"))
    towards = directed.groupBy("low").agg(F.collect_list("high").alias("ahead"))
    both = directed.join(towards, "low").join(towards.select(F.col("low").alias("high"), F.col("ahead").alias("further")), "high")
    corners = both.select("low", "high", F.array_intersect("ahead", "further").alias("third")).where(F.size("third") > 0)
    # the ends of a link are in a triangle for each third user, who is in one
    found = corners.select(F.inline(F.concat(
        F.array(F.struct(F.col("low").alias("user"), F.size("third").alias("n")), F.struct(F.col("high").alias("user"), F.size("third").alias("n"))),
        F.transform("third", lambda u: F.struct(u.alias("user"), F.lit(1).alias("n"))),
    )))
    triangles = found.groupBy("user").agg(F.sum("n").alias("n_triangles")).join(degrees, "user")
    return triangles.select(
        F.col("user").alias("user_id"), "n_links", "n_triangles", (2 * F.col("n_triangles") / (F.col("n_links") * (F.col("n_links") - 1))).alias("closeness")
    )


# --- reference SQL (DuckDB dialect) over the raw ``posts`` table ---

USER_ANSWER_CIRCLES_SQL = """
WITH l AS (SELECT DISTINCT a.ownerUserId AS u, q.ownerUserId AS v FROM posts a JOIN posts q ON a.parentId = q.id
  WHERE a.postTypeId = 2 AND q.postTypeId = 1 AND a.ownerUserId <> q.ownerUserId)
, e AS (SELECT u, v FROM l UNION SELECT v, u FROM l)
, t AS (SELECT x.u, count(*) AS n FROM e x JOIN e y ON x.v = y.u JOIN e z ON y.v = z.u AND z.v = x.u WHERE x.v < y.v GROUP BY x.u)
SELECT u AS user_id, count(*) AS n_links, any_value(n) AS n_triangles, any_value(n) / (count(*) * (count(*) - 1) / 2) AS closeness
FROM t JOIN e USING (u) GROUP BY u
"""
