"""Streaming jobs that bring arriving questions and answers together.

Both sides can arrive first and late. What waits for the other side lies in
the query's checkpoint until it can no longer matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.plans.posts import ANSWER, QUESTION
from lodestar.streaming import sinks
from lodestar.streaming.jobs import _start
from lodestar.workspace import read_or_empty

PAIRS_SCHEMA = "question_id BIGINT, answer_id BIGINT, asked_at TIMESTAMP, answered_at TIMESTAMP"
ALERTS_SCHEMA = "question_id BIGINT, arrived_at TIMESTAMP, due_at TIMESTAMP"
#: Times of arrival in microseconds; a row is a question or an answer, settled only said of questions.
WAITING_SCHEMA = "question_id BIGINT, asked BIGINT, answered BIGINT, settled BOOLEAN"
HOUR = 3_600_000_000


def answers_within(posts: DataFrame, hours: int = 168, lateness: str = "100 days") -> DataFrame:
    """Questions with the answers created up to ``hours`` after them, both bounds
    included, as soon as both have arrived.

    Posts wait for their partner until the greatest creationDate seen is so far
    ahead that a partner would be more than ``lateness`` late."""
    # a watermark shuts out rows that are exactly as late as it allows
    lateness += " 1 second"
    questions = posts.where(F.col("postTypeId") == QUESTION).select(F.col("id").alias("question_id"), F.col("creationDate").alias("asked_at"))
    answers = posts.where((F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull()).select(
        "parentId", F.col("id").alias("answer_id"), F.col("creationDate").alias("answered_at")
    )
    in_time = F.expr(f"answered_at >= asked_at AND answered_at <= asked_at + INTERVAL {hours} HOURS")
    pairs = questions.withWatermark("asked_at", lateness).join(
        answers.withWatermark("answered_at", lateness), (F.col("question_id") == F.col("parentId")) & in_time
    )
    return pairs.select("question_id", "answer_id", "asked_at", "answered_at")


def start_answers_within(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends each micro-batch's new pairs to the epoch-folder table at ``out``."""
    writer = answers_within(posts).writeStream.outputMode("append").foreachBatch(lambda df, epoch: sinks.write_epoch(df, out, epoch))
    return _start(writer, checkpoint, available_now)


def read_answers_within(spark: SparkSession, out: str) -> DataFrame:
    """Every pair once, however often its posts arrived."""
    return sinks.read_append(spark, out, PAIRS_SCHEMA).distinct()


def arrivals(posts: DataFrame) -> DataFrame:
    """Questions and answers by question, with their arrival in microseconds. ``at`` is
    the arrival of all posts but answers; one that isn't a question either stands under
    its own id with nothing else."""
    at, asks = F.unix_micros("loadedAt"), F.col("postTypeId") == QUESTION
    answers = (F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull()
    return posts.select(
        F.when(answers, F.col("parentId")).otherwise(F.col("id")).alias("question_id"),
        F.when(asks, at).alias("asked"), F.when(answers, at).alias("answered"), F.when(asks, F.lit(False)).alias("settled"),
        F.when(answers, F.lit(None)).otherwise(at).alias("at"),
    )


def follow_questions(known: DataFrame, arrived: DataFrame, hours: int = 168, lateness_hours: int = 2400) -> DataFrame:
    """Every question of ``known`` and ``arrived`` with its first arrival and whether it is
    ``settled`` (answered in time, or reported before), and every answer with its arrival.
    The greatest ``at`` or ``answered`` is the latest arrival of any post."""
    wait, late = hours * HOUR, lateness_hours * HOUR
    both = known.withColumn("at", F.col("asked")).unionByName(arrived)
    # dealt out by question once, for the grouping and the window
    once = both.repartition("question_id").groupBy("question_id", "answered").agg(
        F.min("asked").alias("asked"), F.bool_or("settled").alias("settled"), F.max("at").alias("at")
    )
    # latest first, an answer comes before the questions that it isn't too early for
    latest_first = Window.partitionBy("question_id").orderBy(F.coalesce(F.col("answered") + late, F.col("asked")).desc())
    in_time = F.min("answered").over(latest_first) <= F.col("asked") + wait
    settled = F.col("settled") | F.coalesce(in_time, F.lit(False))
    return once.select("question_id", "asked", "answered", settled.alias("settled"), "at")


def start_unanswered(
    posts: DataFrame, out: str, checkpoint: str, available_now: bool = True, hours: int = 168, lateness_hours: int = 2400
) -> StreamingQuery:
    """Appends questions without an answer ``hours`` after they first arrived to the
    epoch-folder table at ``out``, each once.

    Expects posts in the order of loadedAt. An answer counts if it arrived up to
    ``lateness_hours`` before the question or up to ``hours`` after it. Questions and
    answers wait in a table beside the checkpoint's own files until they are
    ``lateness_hours`` old, when copies or partners are no longer expected. Each
    micro-batch reads what the one before it left and writes the other of two
    folders, so a replayed one starts from the same rows."""

    def waiting(epoch: int) -> str:
        return f"{checkpoint.rstrip('/')}/waiting/{epoch % 2}"

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = read_or_empty(spark, lambda: spark.read.schema(WAITING_SCHEMA).parquet(waiting(epoch - 1)), WAITING_SCHEMA)
        kept = follow_questions(known, batch, hours, lateness_hours).persist()
        try:
            now = kept.agg(F.coalesce(F.max(F.greatest("at", "answered")), F.lit(0))).first()[0]
            followed = kept.where("question_id IS NOT NULL").withColumn("due", ~F.col("settled") & (F.col("asked") + hours * HOUR < now))
            due = F.timestamp_micros(F.col("asked") + hours * HOUR).alias("due_at")
            sinks.write_epoch(followed.where("due").select("question_id", F.timestamp_micros("asked").alias("arrived_at"), due), out, epoch)
            left = followed.withColumn("settled", F.col("settled") | F.col("due"))
            fresh = F.greatest("asked", "answered") >= now - lateness_hours * HOUR
            left = left.where(fresh | ~F.col("settled")).select("question_id", "asked", "answered", "settled")
            left.write.mode("overwrite").parquet(waiting(epoch))
        finally:
            kept.unpersist()

    # a micro-batch reads only the columns selected before it
    return _start(arrivals(posts).writeStream.foreachBatch(handle), checkpoint, available_now)


def read_unanswered(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_append(spark, out, ALERTS_SCHEMA)
