"""Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame (for example
``spark.readStream.schema(s).parquet(folder)``), an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``. Pass
``available_now=True`` to process what has arrived and stop; start again
with the same checkpoint to continue. Each ``read_*`` function returns the
job's current result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.columns import hours_between
from lodestar.operators import relational as rel
from lodestar.plans import dump as dump_plans
from lodestar.plans import persons as person_plans
from lodestar.sources import csv_dump, feeds, nodes
from lodestar.sources.text import split_lines
from lodestar.streaming import sinks

POSTS_SCHEMA = (
    "id BIGINT, postTypeId INT, acceptedAnswer STRING, parentId BIGINT, score INT, tag STRING, "
    "ownerUserId BIGINT, creationDate TIMESTAMP, loadedAt TIMESTAMP, title STRING"
)
POSTS_COLUMNS = [c.split()[0] for c in POSTS_SCHEMA.split(", ")]


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- running tag counts ----------------------------------------------------------

TAG_COUNTS_SCHEMA = "tag STRING, n_posts BIGINT"


def tag_counts(posts: DataFrame) -> DataFrame:
    """Running count of posts per non-NULL tag."""
    return posts.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n_posts"))


def start_tag_counts(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Counts kept in the state store; changed counts of each micro-batch go
    to the changelog table at ``out``."""
    writer = tag_counts(posts).writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: sinks.write_epoch(df, out, epoch)
    )
    return _start(writer, checkpoint, available_now)


def read_tag_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, TAG_COUNTS_SCHEMA, ["tag"])


# --- hourly windows with a lateness bound ----------------------------------------

HOURLY_SCHEMA = "window_start TIMESTAMP, n_posts BIGINT"


def hourly_counts(posts: DataFrame, lateness: str = "100 days") -> DataFrame:
    """Posts per one-hour window of creationDate. Windows whose end is older
    than the greatest creationDate seen minus ``lateness`` are final and their
    state is dropped; later rows for them would be ignored."""
    return (
        posts.withWatermark("creationDate", lateness)
        .groupBy(F.window("creationDate", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(F.col("window.start").alias("window_start"), "n_posts")
    )


def start_hourly_counts(
    posts: DataFrame, out: str, checkpoint: str, lateness: str = "100 days", available_now: bool = True
) -> StreamingQuery:
    writer = hourly_counts(posts, lateness).writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: sinks.write_epoch(df, out, epoch)
    )
    return _start(writer, checkpoint, available_now)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, HOURLY_SCHEMA, ["window_start"])


# --- late arrivals ---------------------------------------------------------------

def late_posts(posts: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Rows whose loadedAt is more than ``late_after_hours`` after creationDate,
    whenever they arrive. Copies are kept; reading drops them."""
    return posts.where(F.col("loadedAt") > F.col("creationDate") + F.expr(f"INTERVAL {late_after_hours} HOURS"))


def start_late_posts(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = late_posts(posts).writeStream.outputMode("append").foreachBatch(
        lambda df, epoch: sinks.write_epoch(df, out, epoch)
    )
    return _start(writer, checkpoint, available_now)


def read_late_posts(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct late row: id, creationDate, loadedAt, delay_hours."""
    late = sinks.read_append(spark, out, POSTS_SCHEMA).dropDuplicates(POSTS_COLUMNS)
    return late.select("id", "creationDate", "loadedAt", hours_between("loadedAt", "creationDate").alias("delay_hours"))


# --- first arrival per id --------------------------------------------------------


def first_arrivals(posts: DataFrame, seen: DataFrame) -> DataFrame:
    """Each post id once, at its smallest loadedAt, without the ids of ``seen``."""
    others = [F.col(c) for c in POSTS_COLUMNS if c not in ("id", "loadedAt")]
    first = posts.groupBy("id").agg(F.min(F.struct("loadedAt", *others)).alias("_first"))
    seen = seen.select(F.col("id").alias("_seen"))
    new = first.join(seen, F.col("id").eqNullSafe(F.col("_seen")), "left_anti")
    return new.select("id", "_first.*").select(POSTS_COLUMNS)


def start_first_arrivals(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes each id's first row into the epoch-folder table at ``out``.

    That table is also the set of ids seen so far, so none of them takes memory
    between micro-batches. Each one reads the ids of all epochs before its own."""

    def handle(batch: DataFrame, epoch: int) -> None:
        seen = sinks.read_before(batch.sparkSession, out, POSTS_SCHEMA, epoch)
        sinks.write_epoch(first_arrivals(batch, seen), out, epoch)

    return _start(posts.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_append(spark, out, POSTS_SCHEMA)


# --- person records --------------------------------------------------------------


def start_person_upserts(
    records: DataFrame, store: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Applies each arriving set of person record batches to the node store,
    quarantining rejected lines. Records count in the order of batch and record,
    also when a batch arrives in parts. The store's commit log holds the last
    micro-batch, so a replayed one applies nothing twice."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            rejected = person_plans.classify(rows).where(F.col("reason").isNotNull())
            sinks.write_epoch(rejected.select("record_id", "batch_id", "reason", "line"), quarantine, epoch)
            done = nodes.last_marker(spark, store, person_plans.PERSON)
            if done is None or done < epoch:
                nodes.upsert_nodes(
                    spark, store, person_plans.PERSON, person_plans.applicable(rows),
                    person_plans.KEYS, person_plans.PROPS, person_plans.ORDER, person_plans.BATCH, marker=epoch,
                )
        finally:
            rows.unpersist()

    return _start(records.writeStream.foreachBatch(handle), checkpoint, available_now)


# --- feed files ------------------------------------------------------------------

FEED_ITEM_SCHEMA = (
    "file_id BIGINT, ID STRING, Description STRING, baseScore DOUBLE, baseSeverity STRING, "
    "exploitabilityScore DOUBLE, impactScore DOUBLE"
)


def start_feed_ingest(
    files: DataFrame, out: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Flattens arriving feed files and appends their items; invalid files go
    to the quarantine table with their reason."""

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = feeds.parsed_files(batch, keep=("file_id", "file_path", "feed_year", "fetchedAt")).persist()
        try:
            bad = parsed.where(~F.col("valid")).select("file_id", "file_path", F.col("problem").alias("reason"))
            sinks.write_epoch(bad, quarantine, epoch)
            items = feeds.explode_items(parsed, keep=("file_id",)).select("file_id", *feeds.flat_columns("item"))
            sinks.write_epoch(items, out, epoch)
        finally:
            parsed.unpersist()

    return _start(files.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_feed_items(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_append(spark, out, FEED_ITEM_SCHEMA)


# --- keyword counts over arriving text files ---------------------------------------

KEYWORD_SCHEMA = "term STRING, line_count BIGINT"


def keyword_totals(files: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Running line counts for each term over all arrived files (one row, a
    column per term)."""
    lines = split_lines(files.select("file_id", "content"))
    return lines.agg(*[F.count_if(F.col("value").contains(F.lit(t))).alias(f"_t{i}") for i, t in enumerate(terms)])


def start_keyword_counts(
    files: DataFrame, out: str, checkpoint: str, terms: Sequence[str] = ("spark", "scala"), available_now: bool = True
) -> StreamingQuery:
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = F.array(
            *[F.struct(F.lit(t).alias("term"), F.col(f"_t{i}").cast("bigint").alias("line_count")) for i, t in enumerate(terms)]
        )
        sinks.write_epoch(batch.select(F.inline(rows)), out, epoch)

    writer = keyword_totals(files, terms).writeStream.outputMode("complete").foreachBatch(handle)
    return _start(writer, checkpoint, available_now)


def read_keyword_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, KEYWORD_SCHEMA, ["term"])


# --- dump validation -----------------------------------------------------------------

DUMP_OK_SCHEMA = "line_id BIGINT, postTypeId INT, id INT, acceptedAnswer STRING, parentId INT, score INT, tag STRING"
DUMP_BAD_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING, outcome STRING"


def start_dump_validation(
    lines: DataFrame, ok_out: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validates arriving dump lines: good lines are parsed with the declared
    schema and appended to ``ok_out``; the others go to ``quarantine`` with
    their outcome."""

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = dump_plans.validate_lines(batch).persist()
        try:
            good = checked.where(F.col("problem").isNull()).drop("problem")
            sinks.write_epoch(csv_dump.parse_posts_dump(good), ok_out, epoch)
            bad = checked.where(F.col("problem").isNotNull()).select(
                "line_id", "file_name", "line_no", "line", F.col("problem").alias("outcome")
            )
            sinks.write_epoch(bad, quarantine, epoch)
        finally:
            checked.unpersist()

    return _start(lines.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_dump_outcomes(spark: SparkSession, ok_out: str, quarantine: str) -> DataFrame:
    """outcome, n_lines over both tables."""
    ok = sinks.read_append(spark, ok_out, DUMP_OK_SCHEMA).select(F.lit("ok").alias("outcome"))
    bad = sinks.read_append(spark, quarantine, DUMP_BAD_SCHEMA).select("outcome")
    return rel.count_by(ok.unionByName(bad), ["outcome"], "n_lines")
