"""A table written as numbered versions with a commit log.

Layout under the table folder::

    data/v=<n>/part-*.parquet     full table as of version n
    log/part-*.json               one row per committed version

A version becomes visible only once its log row is written, after its data
folder was committed by Spark's writer. A job that dies before that leaves an
unlogged folder that readers ignore and the next commit of that number
replaces. Readers take the highest logged version. Log rows also carry a
``marker`` (for example the last applied input batch) so restartable jobs can
resume after it. This assumes one writer per table at a time.

Plain Parquet does not support in-place MERGE, and a Spark job may not
overwrite a path it is reading, so every commit writes a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.workspace import read_or_empty

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("marker", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/log"


def _data_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/data/v={version}"


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The commit log: version, marker, rows (empty when nothing was committed)."""
    return read_or_empty(spark, lambda: spark.read.schema(LOG_SCHEMA).json(_log_path(table)), LOG_SCHEMA)


def latest(spark: SparkSession, table: str) -> tuple[int, int | None] | None:
    """(version, marker) of the latest commit, or None. The log has one small
    row per commit, so only a single row reaches the driver."""
    row = read_log(spark, table).orderBy(F.desc("version")).limit(1).collect()
    return (row[0]["version"], row[0]["marker"]) if row else None


def read_version(spark: SparkSession, table: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The latest committed version, or None when nothing was committed."""
    last = latest(spark, table)
    if last is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_data_path(table, last[0]))


def commit(
    spark: SparkSession, table: str, df: DataFrame, marker: int | None = None, previous: int | None = None
) -> int:
    """Write ``df`` as the next version, then log it. Returns the version.

    ``previous`` is the version the caller read (skips a log read when
    given). The data folder for the new version is fully written (Spark's job
    commit publishes it) before the log row exists, so a reader never sees a
    partial version."""
    if previous is None:
        last = latest(spark, table)
        previous = 0 if last is None else last[0]
    version = previous + 1
    df.write.mode("overwrite").parquet(_data_path(table, version))
    _log(spark, table, version, [marker])
    return version


def commit_each(spark: SparkSession, table: str, df: DataFrame, place: str, markers: Sequence[int | None], *within: str) -> int:
    """Write ``df`` as several next versions by one job, then log them all at once.
    Returns the last version.

    The column ``place`` says which of them a row belongs to, from 1. Each needs a
    row and has a marker. Large versions are divided among tasks by ``within``."""
    last = latest(spark, table)
    previous = 0 if last is None else last[0]
    rows = df.withColumn("v", F.col(place) + previous).drop(place).repartitionByRange("v", *within)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(f"{table.rstrip('/')}/data")
    _log(spark, table, previous + 1, markers)
    return previous + len(markers)


def _log(spark: SparkSession, table: str, first: int, markers: Sequence[int | None]) -> None:
    """One file, so that readers see all of these versions or none."""
    rows = [(version, marker, None) for version, marker in enumerate(markers, first)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(table))


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of every committed version, for tables whose versions add up."""
    last = latest(spark, table)
    return None if last is None else spark.read.parquet(f"{table.rstrip('/')}/data").where(F.col("v") <= last[0]).drop("v")


def read_at(spark: SparkSession, table: str, version: int) -> DataFrame:
    """A given committed version."""
    return spark.read.parquet(_data_path(table, version))
