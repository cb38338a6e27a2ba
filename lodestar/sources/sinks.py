"""JSON Lines output.

``write_json`` replaces the target folder's content. Spark's JSON writer
omits NULL fields from each object, so read the output back with a declared
schema (``read_json(..., schema=...)``) rather than by inference, or an
all-NULL column would vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# ISO-8601 with microseconds and offset: Spark's default keeps milliseconds only.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as JSON Lines into the folder ``path``, replacing it.

    With ``single_file`` the rows pass through one shuffle into a single
    partition, so the folder gets exactly one data file. ``repartition(1)``
    keeps the upstream parsing parallel; ``coalesce(1)`` would instead pull all
    upstream work into one task."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(path)
