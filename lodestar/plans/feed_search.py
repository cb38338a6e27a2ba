"""Ranked search over the descriptions of vulnerabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import search
from lodestar.plans.feeds import feed_files, latest_items
from lodestar.sources.feeds import feed_items
from lodestar.workspace import read_or_empty, run_folder

SEARCHES = ("sql injection", "buffer overflow in local files", "remote attackers execute arbitrary code")
#: The latest item of an ID is the greatest by these columns.
PLACE = ("feed_year", "fetchedAt", "file_id", "item_pos")


def add_feed_files(spark: SparkSession, files: DataFrame, folder: str) -> None:
    """Add the descriptions of new feed files to the search index in ``folder``.

    Files that it knows are skipped. A stop before a file is noted as known
    only repeats work, as adding a text twice changes no search."""
    known = read_or_empty(spark, lambda: spark.read.schema("file_id BIGINT").parquet(f"{folder}/known"), "file_id BIGINT")
    new = files.join(known, "file_id", "left_anti")
    search.add_texts(spark, f"{folder}/index", latest_items(feed_items(new), *PLACE, "Description"), "ID", "Description", PLACE)
    new.select("file_id").write.mode("append").parquet(f"{folder}/known")


def search_descriptions(spark: SparkSession, folder: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ``k`` most relevant IDs of every search: search, rank, ID, score."""
    return search.search(spark, f"{folder}/index", searches, k).select("search", "rank", F.col("key").alias("ID"), "score")


def cve_ranked_search(spark: SparkSession, tables: str) -> DataFrame:
    """Indexes every feed file, then answers the default searches."""
    folder = run_folder(spark, "cve_search")
    add_feed_files(spark, feed_files(spark, tables), folder)
    return search_descriptions(spark, folder)
