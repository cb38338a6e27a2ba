"""Report sections written next to a job's result.

A report is a folder with one sub-folder per section: small summaries as
JSON, tables as Parquet. Sections are written by Spark (in parallel for
tables), never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, folder: str, section: str) -> str:
    path = f"{folder.rstrip('/')}/{section}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_summary(spark: SparkSession, folder: str, section: str, values: dict[str, object]) -> str:
    """A one-row summary (counts, schema strings) as JSON."""
    path = f"{folder.rstrip('/')}/{section}"
    cols = ", ".join(f"{k} {'BIGINT' if isinstance(v, int) else 'STRING'}" for k, v in values.items())
    spark.createDataFrame([tuple(values.values())], cols).coalesce(1).write.mode("overwrite").json(path)
    return path
