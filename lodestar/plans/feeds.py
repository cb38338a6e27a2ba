"""Jobs over ``cve_feed_files``: yearly vulnerability feed documents.

Every body is one multi-line JSON document, parsed with a declared schema
(``lodestar.sources.feeds``). A file is valid when it is one complete JSON
document whose top-level object has a ``CVE_Items`` array; only valid files
give items. A file is one row, so one task parses it; files themselves are
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import cvss_v3_band, utc_month
from lodestar.operators import relational as rel
from lodestar.operators import sketches
from lodestar.sources import feeds as fd
from lodestar.sources import reports, versioned
from lodestar.sources.json_lines import read_json
from lodestar.sources.sinks import write_json
from lodestar.sources.tables import CVE_FEED_DOWNLOADS, CVE_FEED_FILES, read_table
from lodestar.workspace import read_or_empty, run_folder

FLAT = fd.FLAT_COLUMNS


def feed_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, CVE_FEED_FILES)


def items(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened items of valid files with file_id, feed_year, fetchedAt and item_pos."""
    return fd.feed_items(feed_files(spark, tables))


# --- scans and checks --------------------------------------------------------------


def scan_json_multiline(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: whether it parsed as a feed and how many items it holds."""
    parsed = fd.parsed_files(feed_files(spark, tables), keep=("file_id",))
    return parsed.select("file_id", "valid", "n_items")


def cve_feed_check(spark: SparkSession, tables: str) -> DataFrame:
    """Files that cannot be flattened or hold no items, with the reason."""
    parsed = fd.parsed_files(feed_files(spark, tables))
    return parsed.where(F.col("problem").isNotNull()).select("file_id", "file_path", "feed_year", "problem")


def invalid_files(parsed: DataFrame) -> DataFrame:
    """Files that are not valid feeds: file_path and reason."""
    return parsed.where(~F.col("valid")).select("file_id", "file_path", F.col("problem").alias("reason"))


def scan_yearly_feeds(
    spark: SparkSession, tables: str, years: Iterable[int] = fd.FEED_YEARS
) -> DataFrame:
    """Per feed year of ``years``: files, valid files and items, in one scan
    of only those years. A year without any file is an error."""
    years = list(years)
    files = feed_files(spark, tables).where(F.col("feed_year").isin(years))
    fd.check_years(files, years)
    folder = run_folder(spark, "scan_yearly_feeds")
    parsed = fd.parsed_files(files).drop("items")
    reports.write_table(parsed, folder, "files")
    parsed = spark.read.parquet(f"{folder}/files")
    reports.write_table(invalid_files(parsed), folder, "invalid_files")
    return parsed.groupBy("feed_year").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("valid").alias("n_valid_files"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
    )


# --- flattening ------------------------------------------------------------------


def cve_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """One six-column row per item of every valid file, nothing filtered."""
    return items(spark, tables).select(*FLAT)


def explode_array(spark: SparkSession, tables: str) -> DataFrame:
    """One row per item: file_id, item_pos (0-based) and ID."""
    return items(spark, tables).select("file_id", F.col("item_pos").cast("int"), "ID")


def array_first_field(spark: SparkSession, tables: str) -> DataFrame:
    """ID and the first description (by position, whatever its language)."""
    return items(spark, tables).select("ID", "Description")


def project_nested(spark: SparkSession, tables: str) -> DataFrame:
    """ID, baseScore and baseSeverity lifted from their nested paths."""
    return items(spark, tables).select("ID", "baseScore", "baseSeverity")


def union_all(spark: SparkSession, tables: str, split_year: int = 2013) -> DataFrame:
    """Items of years <= ``split_year`` followed by items of years >=
    ``split_year``, by position, duplicates kept (the split year twice)."""
    flat = items(spark, tables).select("feed_year", "ID", "baseScore")
    early = flat.where(F.col("feed_year") <= split_year).select("ID", "baseScore")
    late = flat.where(F.col("feed_year") >= split_year).select("ID", "baseScore")
    return rel.union_all([early, late])


def parsed_once(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``parsed_files`` written as a table, for jobs that read both its items and its problems."""
    return spark.read.parquet(reports.write_table(fd.parsed_files(files), run_folder(spark, "parsed_feeds"), "files"))


def run_cve_etl(
    spark: SparkSession,
    files: DataFrame,
    out: str,
    years: Iterable[int] = fd.FEED_YEARS,
    single_file: bool = True,
) -> DataFrame:
    """Flatten every valid feed file of ``years`` into JSON Lines at ``out``
    (one data file by default), replacing the folder. Fails when a year has no
    file; returns the invalid files with path and reason (not flattened)."""
    years = list(years)
    chosen = files.where(F.col("feed_year").isin(years))
    fd.check_years(chosen, years)
    parsed = parsed_once(spark, chosen)
    flat = fd.explode_items(parsed).select(*fd.flat_columns("item"))
    write_json(flat, out, single_file=single_file)
    return invalid_files(parsed)


def run_cve_etl_on_files(
    spark: SparkSession,
    template: str,
    out: str,
    years: Iterable[int] = fd.FEED_YEARS,
    single_file: bool = True,
) -> DataFrame:
    """The yearly feed ETL over feed files on storage: ``template`` holds
    ``{year}`` (for example ``.../nvdcve-1.1-{year}.json``). All years are read
    in one multi-line scan with the declared schema; a missing or truncated
    file is an error. Items are flattened to the six columns and written as
    JSON Lines to ``out`` (one data file by default), replacing it. Returns
    the written rows read back with the declared schema."""
    docs = fd.read_feed_files(spark, template, years)
    write_json(fd.flatten_cves(docs), out, single_file=single_file)
    return read_json(spark, out, schema=fd.FLAT_SCHEMA)


def cve_feed_etl(spark: SparkSession, tables: str) -> DataFrame:
    """The yearly feed ETL: flatten 2002-2024 into one JSON Lines file and
    read the output back with the declared six-column schema."""
    folder = run_folder(spark, "cve_feed_etl")
    invalid = run_cve_etl(spark, feed_files(spark, tables), f"{folder}/cves")
    reports.write_table(invalid, folder, "invalid_files")
    return read_json(spark, f"{folder}/cves", schema=fd.FLAT_SCHEMA)


# --- per-year and per-id reports ---------------------------------------------------


def cve_severity_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Items per feed year and stated v3 base severity (NULL its own group)."""
    it = items(spark, tables).select("feed_year", F.col("baseSeverity").alias("severity"))
    return rel.count_by(it, ["feed_year", "severity"], "n_items")


def cve_score_stats_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed year: items, items with v3 metrics, mean and max base score."""
    return items(spark, tables).groupBy("feed_year").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if("has_v3").alias("n_with_v3"),
        F.avg("baseScore").alias("avg_base_score"),
        F.max("baseScore").alias("max_base_score"),
    )


def cve_duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    """IDs occurring more than once: occurrences, files, first and last year."""
    it = items(spark, tables).where(F.col("ID").isNotNull())
    return (
        it.groupBy("ID")
        .agg(
            F.count(F.lit(1)).alias("n_occurrences"),
            F.count_distinct("file_id").alias("n_files"),
            F.min("feed_year").alias("first_year"),
            F.max("feed_year").alias("last_year"),
        )
        .where(F.col("n_occurrences") > 1)
    )


def latest_items(it: DataFrame, *columns: str) -> DataFrame:
    """Per ID, the occurrence in the latest file (feed_year, fetchedAt,
    file_id, then position): ID and ``columns``."""
    order = [F.col(c) for c in ("feed_year", "fetchedAt", "file_id", "item_pos")]
    return rel.latest_per_key(it.where(F.col("ID").isNotNull()), ["ID"], order, columns).select("ID", *columns)


def cve_latest_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Per ID, its item in the latest file that has it."""
    return latest_items(items(spark, tables), "file_id", "feed_year", "Description", "baseScore", "baseSeverity")


def cve_weakness_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed year and weakness type: vulnerabilities with it and their mean
    v3 base score. Each ID counts by its latest item, once under each of its
    weaknesses, and under NULL when it has none."""
    it = latest_items(items(spark, tables), "feed_year", "baseScore", "problemtype")
    listed = it.select("feed_year", "baseScore", F.explode_outer(fd.weaknesses("problemtype")).alias("weakness"))
    return listed.groupBy("feed_year", "weakness").agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg("baseScore").alias("avg_base_score")
    )


def cve_score_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per ID, the downloaded files in which its base score differs from the
    valid file before that holds it. An ID's history is one number per file."""
    it = fd.feed_items(read_table(spark, tables, CVE_FEED_DOWNLOADS), keep=("file_id", "fetchedAt"))
    scores = it.where(F.col("ID").isNotNull()).groupBy("ID", "file_id", "fetchedAt").agg(
        F.max_by(F.struct("baseScore"), "item_pos").alias("now")
    )
    history = Window.partitionBy("ID").orderBy("fetchedAt", "file_id")
    return (
        scores.withColumn("before", F.lag("now").over(history))
        .where(F.col("before").isNotNull() & ~F.col("now.baseScore").eqNullSafe(F.col("before.baseScore")))
        .select("ID", "file_id", "fetchedAt", F.col("before.baseScore").alias("previous_score"), "now.baseScore",
                (F.col("now.baseScore") - F.col("before.baseScore")).alias("change"))
    )


def cve_scores_at_month_end(spark: SparkSession, tables: str) -> DataFrame:
    """The base score in force for every ID at the end of each month, from the
    last download that holds the ID.

    Each ID keeps one row per month with a download of it; these rows are then
    carried on to the next one, or to the month of the last valid file."""
    parsed = fd.parsed_files(read_table(spark, tables, CVE_FEED_DOWNLOADS), keep=("file_id", "fetchedAt")).where("valid")
    it = parsed.select("file_id", "fetchedAt", F.posexplode_outer("items").alias("item_pos", "item"))
    score = F.struct("file_id", fd.flat_columns("item")[FLAT.index("baseScore")])
    # the row without an ID stands for files, so that empty ones count as downloads too
    monthly = it.groupBy(F.col("item.cve.CVE_data_meta.ID").alias("ID"), utc_month("fetchedAt").alias("month")).agg(
        F.max_by(score, F.struct("fetchedAt", "file_id", "item_pos")).alias("score")
    )
    monthly = spark.read.parquet(reports.write_table(monthly, run_folder(spark, "scores_at_month_end"), "monthly"))
    last = monthly.agg(F.max("month")).first()[0]
    following = monthly.where("ID IS NOT NULL").withColumn("next", F.lead("month").over(Window.partitionBy("ID").orderBy("month")))
    months = F.sequence("month", F.coalesce(F.add_months("next", -1), F.lit(last)), F.expr("INTERVAL 1 MONTH"))
    return following.select("ID", F.explode(months).alias("month"), "score.file_id", "score.baseScore")


def cve_severity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Items with CVSS v3 data whose stated severity differs from the band of
    their base score (case matters; NULL against non-NULL differs)."""
    it = items(spark, tables).where("has_cvss_v3").withColumn("expected", cvss_v3_band("baseScore"))
    return it.where(~F.col("baseSeverity").eqNullSafe(F.col("expected"))).select(
        "file_id", F.col("item_pos").cast("int"), "ID", "baseScore", "baseSeverity", "expected"
    )


def cve_top_critical(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k IDs with the highest v3 base score (greatest over occurrences),
    ties by ID."""
    it = items(spark, tables).where(F.col("ID").isNotNull() & F.col("baseScore").isNotNull())
    best = it.groupBy("ID").agg(F.max("baseScore").alias("baseScore"))
    return rel.ranked_top_k(best, [F.desc("baseScore"), F.asc("ID")], k).select(
        F.col("rank").cast("int"), "ID", "baseScore"
    )


def cve_keyword_search(spark: SparkSession, tables: str, phrase: str = "sql injection") -> DataFrame:
    """IDs whose first description contains ``phrase``, ignoring case, with
    the number of matching items."""
    it = items(spark, tables).where(F.col("ID").isNotNull())
    hit = F.lower(F.col("Description")).contains(F.lower(F.lit(phrase)))
    return it.where(hit).groupBy("ID").agg(F.count(F.lit(1)).alias("n_matches"))


def cve_description_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per description language: entries, and items whose first entry has it."""
    entries = items(spark, tables).select(F.posexplode("descriptions").alias("at", "d"))
    return entries.groupBy(F.col("d.lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(F.col("at") == 0).alias("n_first")
    )


def approx_distinct_cve_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct non-NULL IDs over all valid files
    (HyperLogLog++, 0.5% relative standard deviation)."""
    it = items(spark, tables).where(F.col("ID").isNotNull())
    return sketches.approx_distinct(it, "ID", rsd=0.005, alias="est_distinct_ids")


# --- keyed merge -----------------------------------------------------------------

MERGE_ORDER = ("fetchedAt", "file_id", "item_pos")


def merge_feed_files(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Merge feed files into a table keyed by ID, files applied in download
    order (fetchedAt, file_id) and items by position, later ones replacing all
    fields of earlier ones. Files already applied are skipped, so a rerun
    changes nothing; newly added files merge on top. Returns the invalid
    files that were skipped.

    The table is a versioned table; each version stores the ordering key of
    every row so later merges keep download order."""
    last = versioned.latest(spark, table)
    previous = None if last is None else versioned.read_at(spark, table, last[0])
    seen_path = f"{table}/applied"
    applied_ids = read_or_empty(spark, lambda: spark.read.schema("file_id BIGINT").parquet(seen_path), "file_id BIGINT")
    pending = files.join(applied_ids, "file_id", "left_anti")
    parsed = parsed_once(spark, pending)
    skipped = invalid_files(parsed)
    new_items = fd.explode_items(parsed).select(
        *[F.col(c) for c in MERGE_ORDER if c != "item_pos"], "item_pos", *fd.flat_columns("item")
    ).where(F.col("ID").isNotNull())
    candidates = new_items if previous is None else new_items.unionByName(previous)
    order = [F.col(c) for c in MERGE_ORDER]
    cols = ["fetchedAt", "file_id", "item_pos", *FLAT[1:]]
    merged = rel.latest_per_key(candidates, ["ID"], order, cols).select("ID", *cols)
    # Merging is idempotent (the same items keep the same maxima), so a stop
    # between the commit and the applied-files log only repeats work.
    versioned.commit(spark, table, merged, previous=0 if last is None else last[0])
    pending.select("file_id").write.mode("append").parquet(seen_path)
    return skipped


def cve_incremental_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed feed table after merging every file in download order."""
    folder = run_folder(spark, "cve_incremental_merge")
    table = f"{folder}/cves"
    skipped = merge_feed_files(spark, feed_files(spark, tables), table)
    reports.write_table(skipped, folder, "skipped_files")
    merged = versioned.read_version(spark, table)
    return merged.select("ID", "file_id", *FLAT[1:])


# --- restartable flattening ------------------------------------------------------

COMMITTED_SCHEMA = "file_id BIGINT, commit INT"


def _committed(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, lambda: spark.read.schema(COMMITTED_SCHEMA).parquet(f"{out}/committed"), COMMITTED_SCHEMA)


def flatten_incrementally(
    spark: SparkSession,
    files: DataFrame,
    out: str,
    files_per_commit: int = 2000,
    max_commits: int | None = None,
) -> int:
    """Flatten feed files into ``out`` in ascending file_id, a group of files
    per commit, so a stopped run can be started again.

    A group's items go into one folder, ``data/commit=<number>``, and only then
    are the group's file ids appended to the ``committed`` log with that
    number. A restart skips committed files and overwrites the folder of a
    group that did not commit, so no item is lost or doubled; files added later
    are picked up on the next run. Only the pending file ids reach the driver.
    Returns the number of groups committed by this call."""
    done = _committed(spark, out)
    last = done.agg(F.max("commit")).first()[0]
    pending = files.join(done, "file_id", "left_anti")
    ids = sorted(r[0] for r in pending.select("file_id").distinct().collect())
    groups = [ids[i : i + files_per_commit] for i in range(0, len(ids), files_per_commit)][:max_commits]
    for number, group in enumerate(groups, 0 if last is None else last + 1):
        # files that lie together in the table are parsed by different tasks
        chunk = fd.parsed_files(pending.where(F.col("file_id").between(group[0], group[-1])).repartition("file_id"))
        flat = fd.explode_items(chunk, keep=("file_id",)).select("file_id", "item_pos", *fd.flat_columns("item"))
        flat.write.mode("overwrite").parquet(f"{out}/data/commit={number}")
        log = spark.createDataFrame([(i, number) for i in group], COMMITTED_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{out}/committed")
    return len(groups)


def read_incremental_output(spark: SparkSession, out: str) -> DataFrame:
    """Items of committed files only: file_id, item_pos and the six columns."""
    schema = "file_id BIGINT, item_pos INT, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fd.FLAT_SCHEMA.fields) + ", commit INT"
    data = read_or_empty(spark, lambda: spark.read.schema(schema).parquet(f"{out}/data"), schema)
    return data.join(_committed(spark, out), ["file_id", "commit"], "left_semi").select("file_id", "item_pos", *FLAT)
