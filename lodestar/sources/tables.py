"""The Parquet input tables, each at ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "posts"
POST_EXPORTS = "post_exports"
USERS = "users"
PERSON_RECORDS = "person_records"
CVE_FEED_FILES = "cve_feed_files"
CVE_FEED_DOWNLOADS = "cve_feed_downloads"
TEXT_FILES = "text_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
