"""Text to lines.

A file's lines are its content split at LF, CRLF or a lone CR. The separators
belong to no line, a line end at the very end of the content adds no empty
line, and empty content has no lines. Blank and white-space-only lines stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def line_array(content: str | Column) -> Column:
    """The lines of a text value as an array of strings (no explode)."""
    c = F.col(content) if isinstance(content, str) else content
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def split_lines(
    files: DataFrame, content_col: str = "content", keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """One row per line: the ``keys`` columns, ``line_no`` (1-based) and ``value``.

    The split is a per-row generator, so it runs inside the scan stage with no
    shuffle."""
    return files.select(
        *keys, F.posexplode(line_array(content_col)).alias("line_pos", "value")
    ).select(*keys, (F.col("line_pos") + 1).cast("bigint").alias("line_no"), "value")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text files on storage, one ``value`` row per line (Spark's text source)."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths))
