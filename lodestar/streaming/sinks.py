"""Epoch-folder sinks for ``foreachBatch``.

Each micro-batch writes ``<out>/_epoch=<id>``, replacing that folder if the
batch is replayed after a failure, so output is exactly once per epoch.

* An append table is the union of all epochs.
* A changelog table holds, per epoch, the rows whose value changed (update
  output mode); the current table is, per key, the row of the latest epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_or_empty

EPOCH = "_epoch"


def epoch_path(out: str, epoch_id: int) -> str:
    return f"{out.rstrip('/')}/{EPOCH}={epoch_id}"


def write_epoch(df: DataFrame, out: str, epoch_id: int) -> None:
    """Write one micro-batch's rows into its epoch folder."""
    df.write.mode("overwrite").parquet(epoch_path(out, epoch_id))


def read_append(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows of an append table (empty with ``schema`` when none yet)."""
    return _epochs(spark, out, schema).drop(EPOCH)


def read_before(spark: SparkSession, out: str, schema: str, epoch_id: int) -> DataFrame:
    """The rows of an append table from the epochs before ``epoch_id``."""
    return _epochs(spark, out, schema).where(F.col(EPOCH) < epoch_id).drop(EPOCH)


def _epochs(spark: SparkSession, out: str, schema: str) -> DataFrame:
    schema = f"{schema}, {EPOCH} BIGINT"
    return read_or_empty(spark, lambda: spark.read.schema(schema).parquet(out), schema)


def read_changelog(spark: SparkSession, out: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog: per key, the row from the latest epoch."""
    df = _epochs(spark, out, schema)
    cols = [c for c in df.columns if c not in keys and c != EPOCH]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(EPOCH))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])
