"""The posts, users, keyword and person reports straight from files.

Each report takes file locations and writes its sections under a folder:

* posts: headerless CSV files, one record a line
* users: CSV files with a header line, columns id, name, age, city in this order
* keywords: text files
* persons: JSON Lines, one location per load batch, or one folder that holds a
  folder ``batch_id=<number>`` for each, which takes one scan for all batches
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import relational as rel
from lodestar.operators import text as txt
from lodestar.plans import dump, persons, users
from lodestar.plans.text import REPORT_TERMS
from lodestar.sources import csv_dump, reports
from lodestar.sources.text import read_lines


def posts_report(spark: SparkSession, files: str | Sequence[str], folder: str) -> DataFrame:
    """Writes the inferred ``schema`` with row counts, a five-row ``preview`` and
    the ``rankings`` of posts CSV files; returns the rankings."""
    lines = read_lines(spark, files).select(F.col("value").alias("line"))
    reports.write_table(csv_dump.infer_dump_types(lines), folder, "schema")
    loaded = csv_dump.parse_posts_dump(lines, keep=()).drop("acceptedAnswer").persist()
    try:
        report = dump.rankings_report(spark, loaded)
        reports.write_table(report.preview, folder, "preview")
        return spark.read.parquet(reports.write_table(report.rankings, folder, "rankings"))
    finally:
        loaded.unpersist()


def person_lines(spark: SparkSession, batches: str | Sequence[str], folder: str) -> DataFrame:
    """Lines of JSON Lines files as person records: ``batch_id`` is the place of
    the location in ``batches``, or the number in the folder's name where that is
    a single folder. ``record_id`` rises with the place in a file.

    Large files are read in blocks by many tasks. A line's number is the first
    byte of its block plus the lines before it in the block, of which there
    are never more than bytes. The lines are written first, so that their
    numbers stay the same in every later read."""
    block = ["batch_id", "_file", "_start"]
    numbered = [(batches, F.col("batch_id"))] if isinstance(batches, str) else [(at, F.lit(i)) for i, at in enumerate(batches)]
    read = [
        spark.read.text(location).select(
            number.cast("bigint").alias("batch_id"), F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at"),
            F.col("value").alias("line"),
        )
        for location, number in numbered
    ]
    landed = spark.read.parquet(reports.write_table(rel.union_all(read), folder, "lines"))
    firsts = landed.groupBy(*block).agg(F.min("_at").alias("_first"))
    return landed.join(firsts, block).select("batch_id", (F.col("_start") + F.col("_at") - F.col("_first")).alias("record_id"), "line")


def persons_report(spark: SparkSession, batches: str | Sequence[str], folder: str) -> DataFrame:
    """Applies JSON Lines files of persons in the order given, rejected lines
    going to ``quarantine`` with their reason; returns the Person nodes."""
    records = person_lines(spark, batches, folder)
    persons.apply_batches(spark, records, f"{folder}/nodes", quarantine=f"{folder}/quarantine")
    return persons.read_person_nodes(spark, f"{folder}/nodes")


def all_reports(
    spark: SparkSession, posts_csv: str | Sequence[str], users_csv: str, text_files: str | Sequence[str],
    person_batches: str | Sequence[str], folder: str,
) -> DataFrame:
    """Runs the four reports; returns one row per entry: report, item, value."""
    ranked = posts_report(spark, posts_csv, f"{folder}/posts")
    people = users.write_report(spark, users.scan_csv_header(spark, users_csv, multiline=True), f"{folder}/users")
    terms = txt.keyword_line_counts(read_lines(spark, text_files).select("value"), REPORT_TERMS)
    nodes = persons_report(spark, person_batches, f"{folder}/persons")

    def entries(df: DataFrame, report, item, value) -> DataFrame:
        return df.select(report.alias("report"), item.cast("string").alias("item"), value.cast("bigint").alias("value"))

    none = F.lit(None)
    is_tag = F.col("section") == "popular_tags"
    return rel.union_all([
        entries(ranked, F.col("section"), F.when(is_tag, F.col("tag")).otherwise(F.col("id").cast("string")),
                F.when(is_tag, F.col("frequency")).otherwise(F.col("score"))),
        entries(people.row_count, F.lit("users"), none, F.col("row_count")),
        entries(people.adult_count, F.lit("users_25"), none, F.col("row_count")),
        entries(people.city_counts, F.lit("users_by_city"), F.col("city"), F.col("user_count")),
        entries(terms, F.lit("keyword_lines"), F.col("term"), F.col("line_count")),
        entries(nodes, F.lit("persons"), F.concat_ws(" ", "name", "surname"), F.col("age")),
    ])
