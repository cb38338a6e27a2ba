"""Yearly vulnerability feed documents.

Each feed file is one JSON document spanning many lines, holding an array
``CVE_Items`` of nested items. Files are parsed with a declared schema that
names only the fields the jobs read, so the parser skips everything else.
A file is valid when its body is one complete JSON document whose top-level
object has a ``CVE_Items`` array.

The flattened item columns are:

====================  ==================================================
ID                    cve.CVE_data_meta.ID
Description           value of cve.description.description_data[0]
baseScore             impact.baseMetricV3.cvssV3.baseScore
baseSeverity          impact.baseMetricV3.cvssV3.baseSeverity
exploitabilityScore   impact.baseMetricV3.exploitabilityScore
impactScore           impact.baseMetricV3.impactScore
====================  ==================================================

A missing path gives NULL; there is no fallback to other metric versions.
An item's ``problemtype`` stays JSON text, which ``weaknesses`` reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.columns import first_field

# Declared shape of a feed document: only the fields the jobs read.
FEED_DDL = """
CVE_Items ARRAY<STRUCT<
  cve: STRUCT<
    CVE_data_meta: STRUCT<ID: STRING>,
    description: STRUCT<description_data: ARRAY<STRUCT<lang: STRING, value: STRING>>>,
    problemtype: STRING>,
  impact: STRUCT<
    baseMetricV3: STRUCT<
      cvssV3: STRUCT<baseScore: STRING, baseSeverity: STRING>,
      exploitabilityScore: STRING,
      impactScore: STRING>>>>
"""

FLAT_COLUMNS = ["ID", "Description", "baseScore", "baseSeverity", "exploitabilityScore", "impactScore"]
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("baseScore", T.DoubleType(), True),
        T.StructField("baseSeverity", T.StringType(), True),
        T.StructField("exploitabilityScore", T.DoubleType(), True),
        T.StructField("impactScore", T.DoubleType(), True),
    ]
)
FEED_YEARS = tuple(range(2002, 2025))

# The type of one item, for documents in which some element isn't an object.
ITEM_DDL = FEED_DDL.strip().removeprefix("CVE_Items ARRAY<")[:-1]
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_feed(body: str | Column) -> Column:
    """A struct of ``problem`` and ``items`` for the text of a feed file.

    The problem is 'invalid_json' when the text is not one complete JSON
    document, 'no_items' when its top level is no object with a CVE_Items
    array, 'empty_items' when the array has no elements, else NULL. Scores are
    read as text, so a value of an unexpected type costs that value only.

    The text is parsed as the only element of an array: anything before or
    after the document then makes it invalid or a second element."""
    whole = F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit("]"))

    def judge(docs: Column) -> Column:
        any_json = F.from_json(whole, "ARRAY<STRING>", STRICT_JSON)
        loose = F.get(F.from_json(whole, "ARRAY<STRUCT<CVE_Items: ARRAY<STRING>>>", STRICT_JSON), F.lit(0)).getField("CVE_Items")
        items = F.coalesce(F.get(docs, F.lit(0)).getField("CVE_Items"), F.transform(loose, lambda x: F.from_json(x, ITEM_DDL, STRICT_JSON)))
        one = F.coalesce(F.when(docs.isNotNull(), F.size(docs)).otherwise(F.size(any_json)) == 1, F.lit(False))
        problem = F.when(~one, "invalid_json").when(items.isNull(), "no_items").when(F.size(items) == 0, "empty_items")
        return F.struct(problem.alias("problem"), F.when(one, items).alias("items"))

    # a one-element array holds the parsed documents, so they are parsed once
    docs = F.from_json(whole, f"ARRAY<STRUCT<{FEED_DDL.strip()}>>", STRICT_JSON)
    return F.get(F.transform(F.array(docs), judge), F.lit(0))


def parsed_files(files: DataFrame, keep: Sequence[str] = ("file_id", "file_path", "feed_year", "fetchedAt")) -> DataFrame:
    """One row per feed file: ``keep`` columns, ``valid``, ``problem``,
    ``n_items`` (NULL when not valid) and the parsed ``items`` array."""
    # The parsed document comes out of a one-element generator: filters on
    # its fields then stay above the parse instead of being pushed below it
    # with the parse copied into them, so every body is parsed exactly once.
    valid = F.col("problem").isNull() | (F.col("problem") == "empty_items")
    return (
        files.select(*keep, F.inline(F.array(parse_feed("body"))))
        .withColumn("valid", valid)
        .withColumn("n_items", F.when(valid, F.size("items").cast("bigint")))
    )


def explode_items(parsed: DataFrame, keep: Sequence[str] = ("file_id", "feed_year", "fetchedAt")) -> DataFrame:
    """One row per element of ``items`` of valid files: ``keep`` columns,
    ``item_pos`` (0-based) and ``item``. Empty arrays and invalid files give
    no rows (``posexplode``, not the outer variant)."""
    return parsed.where("valid").select(*keep, F.posexplode("items").alias("item_pos", "item"))


def flat_columns(item: str | Column = "item") -> list[Column]:
    """The six flattened item columns, by path."""
    it = F.col(item) if isinstance(item, str) else item
    v3 = it.getField("impact").getField("baseMetricV3")
    return [
        it.getField("cve").getField("CVE_data_meta").getField("ID").alias("ID"),
        first_field(it.getField("cve").getField("description").getField("description_data"), "value").alias("Description"),
        v3.getField("cvssV3").getField("baseScore").try_cast("double").alias("baseScore"),
        v3.getField("cvssV3").getField("baseSeverity").alias("baseSeverity"),
        v3.getField("exploitabilityScore").try_cast("double").alias("exploitabilityScore"),
        v3.getField("impactScore").try_cast("double").alias("impactScore"),
    ]


def weaknesses(problemtype: str | Column) -> Column:
    """The distinct weakness names, such as 'CWE-79', in the ``problemtype`` text of an item."""
    listed = F.from_json(problemtype, "problemtype_data ARRAY<STRUCT<description: ARRAY<STRUCT<value: STRING>>>>", STRICT_JSON)
    names = F.flatten(F.filter(listed["problemtype_data"]["description"], lambda d: d.isNotNull()))["value"]
    return F.array_distinct(F.array_compact(names))


def feed_items(files: DataFrame, keep: Sequence[str] = ("file_id", "feed_year", "fetchedAt")) -> DataFrame:
    """Flattened items of valid files: ``keep`` columns, ``item_pos``, the six
    flat columns, ``has_v3`` and ``has_cvss_v3``."""
    items = explode_items(parsed_files(files, keep=tuple(dict.fromkeys([*keep, "file_id"]))), keep)
    v3 = F.col("item.impact.baseMetricV3")
    return items.select(
        *keep,
        "item_pos",
        *flat_columns("item"),
        v3.isNotNull().alias("has_v3"),
        v3.getField("cvssV3").isNotNull().alias("has_cvss_v3"),
        F.col("item.cve.description.description_data").alias("descriptions"),
        F.col("item.cve.problemtype").alias("problemtype"),
    )


def flatten_cves(feed_docs: DataFrame, items_col: str = "CVE_Items") -> DataFrame:
    """The six flat columns from already-parsed feed documents, one row per
    element of ``items_col``; nothing is filtered."""
    return feed_docs.select(F.explode(items_col).alias("item")).select(*flat_columns("item"))


def year_paths(template: str, years: Iterable[int] = FEED_YEARS) -> list[str]:
    """Paths of yearly feed files from a template holding ``{year}``."""
    return [template.format(year=y) for y in years]


def read_feed_files(spark: SparkSession, template: str, years: Iterable[int] = FEED_YEARS) -> DataFrame:
    """Yearly feed files on storage in one multi-path scan, each file one
    multi-line document, with the declared schema. ``mode=FAILFAST`` makes a
    truncated file an error instead of silently giving no rows; a missing file
    is an error too."""
    return (
        spark.read.schema(FEED_DDL.strip())
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(year_paths(template, years))
        .withColumn("file_path", F.col("_metadata.file_path"))
    )


def check_years(parsed: DataFrame, years: Iterable[int] = FEED_YEARS) -> None:
    """Raise when one of ``years`` has no feed file at all. Only the distinct
    years (a bounded list) reach the driver."""
    wanted = set(years)
    present = {r[0] for r in parsed.select("feed_year").where(F.col("feed_year").isin(list(wanted))).distinct().collect()}
    missing = sorted(wanted - present)
    if missing:
        raise ValueError(f"no feed file for year(s) {missing}")
