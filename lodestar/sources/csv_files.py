"""CSV files on storage, read by position.

* Without a schema, Spark infers column types in an extra pass over the files
  and names the columns ``_c0`` onwards (an all-empty column is a string).
* With a schema, cells bind to it by position; a cell that does not parse as
  its type becomes NULL and the row stays (PERMISSIVE mode). Short rows are
  padded with NULLs and extra cells are dropped. An empty cell, quoted or
  not, is NULL.
* With ``header``, the first line of each file is skipped and its names are
  ignored.

Avoid DROPMALFORMED: Spark may then return different row counts for
``count()`` and for a full read of the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    header: bool = False,
) -> DataFrame:
    """Read headerless or header CSV files; infer types only when no schema
    is given."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.csv(paths if isinstance(paths, str) else list(paths), header=header)
