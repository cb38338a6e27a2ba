"""Jobs over ``text_files`` (file_id, path, content).

A file's lines are its content split at LF, CRLF or a lone CR; a final line
end adds no empty line and empty content has no lines. Copied files count as
their own files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import line_end_kind, whitespace_only
from lodestar.operators import text as txt
from lodestar.sources.tables import TEXT_FILES, read_table, table_path
from lodestar.sources.text import line_array, split_lines

# Terms of the keyword line report: two single letters, then two words.
REPORT_TERMS = ("a", "b", "spark", "scala")
# Default terms of the one-pass keyword count.
DEFAULT_TERMS = ("a", "b", "the", "Spark", "spark", "scala", "%", ".", "naïve", "zzqx")
# Terms of the per-file and cached counts.
SPARK_SCALA = ("spark", "scala")


def text_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TEXT_FILES)


def text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines of every file of a text-files table at ``location``:
    file_id, line_no, value."""
    return split_lines(spark.read.parquet(location).select("file_id", "content"))


def scan_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per line of every text file: file_id, line_no, value."""
    return text_lines(spark, table_path(tables, TEXT_FILES))


def filter_contains(spark: SparkSession, tables: str, term: str = "Spark") -> DataFrame:
    """Lines containing ``term`` literally and case-sensitively."""
    return txt.lines_containing(scan_text_lines(spark, tables), term)


def count_keyword_lines(spark: SparkSession, tables: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Lines containing each term, all terms counted in one pass."""
    return txt.keyword_line_counts(scan_text_lines(spark, tables), terms)


def keyword_line_report(spark: SparkSession, location: str, terms: Sequence[str] = REPORT_TERMS) -> DataFrame:
    """Lines of all text files containing each term: read the files as lines
    once and count every term in the same pass."""
    return txt.keyword_line_counts(text_lines(spark, location), terms)


def keyword_line_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """``keyword_line_report`` over the text-files table of ``tables``."""
    return keyword_line_report(spark, table_path(tables, TEXT_FILES), REPORT_TERMS)


def cache_reuse(spark: SparkSession, tables: str, terms: Sequence[str] = SPARK_SCALA) -> DataFrame:
    """Counts each term on the same cached lines, one action per term, then
    releases the cache. Only the per-term counts reach the driver."""
    lines = scan_text_lines(spark, tables).select("value").cache()
    try:
        counts = [(t, txt.lines_containing(lines, t).count()) for t in terms]
    finally:
        lines.unpersist()
    return spark.createDataFrame(counts, "term STRING, line_count BIGINT")


def keyword_counts_per_file(spark: SparkSession, tables: str, terms: Sequence[str] = SPARK_SCALA) -> DataFrame:
    """Per file and term, the lines containing the term (0 when none).
    Counted inside each row on the file's line array: no shuffle."""
    files = text_files(spark, tables).select("file_id", line_array("content").alias("lines"))
    per_file = files.select("file_id", F.inline(txt.per_row_keyword_counts(F.col("lines"), terms)))
    return per_file.select("file_id", "term", "line_count")


def word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """How often each white-space-separated word occurs, and in how many files."""
    return txt.word_frequencies(text_files(spark, tables), "content", "file_id")


def text_line_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: lines, blank lines, longest line in code points and the kind
    of line end. Computed inside each row: no shuffle."""
    files = text_files(spark, tables).select("file_id", "content", line_array("content").alias("lines"))
    return files.select(
        "file_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("lines", whitespace_only)).cast("bigint").alias("n_blank"),
        F.coalesce(F.array_max(F.transform("lines", F.char_length)), F.lit(0)).cast("int").alias("max_line_chars"),
        line_end_kind("content").alias("line_end"),
    )


def duplicate_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose content occurs in more than one file, with the smallest
    file_id of that content and the number of files holding it.

    Files are grouped by a SHA-256 digest plus the length of the content, so
    only 40 bytes per file are shuffled instead of whole texts."""
    keyed = text_files(spark, tables).select(
        "file_id", F.sha2("content", 256).alias("_digest"), F.length("content").alias("_len")
    )
    groups = keyed.groupBy("_digest", "_len").agg(
        F.min("file_id").alias("original_id"), F.count(F.lit(1)).alias("n_copies")
    ).where(F.col("n_copies") > 1)
    return keyed.join(groups, ["_digest", "_len"]).select("file_id", "original_id", "n_copies")


# --- reference SQL (DuckDB dialect) over the raw ``text_files`` table ---

_LINES_CTE = """
WITH f AS (SELECT file_id, content,
                  regexp_replace(content, '(\\r\\n|\\r|\\n)$', '') AS body FROM text_files),
l AS (SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS value
      FROM (SELECT file_id, regexp_split_to_array(body, '\\r\\n|\\r|\\n') AS parts FROM f WHERE content <> ''))
"""

SCAN_TEXT_LINES_SQL = _LINES_CTE + "SELECT file_id, line_no, value FROM l"
FILTER_CONTAINS_SQL = _LINES_CTE + "SELECT file_id, line_no, value FROM l WHERE contains(value, 'Spark')"
COUNT_KEYWORD_LINES_SQL = _LINES_CTE + """
SELECT t.term, count(l.value) AS line_count
FROM (VALUES ('a'), ('b'), ('the'), ('Spark'), ('spark'), ('scala'), ('%'), ('.'), ('naïve'), ('zzqx')) t(term)
LEFT JOIN l ON contains(l.value, t.term) GROUP BY t.term
"""
KEYWORD_LINE_REPORT_SQL = _LINES_CTE + """
SELECT t.term, count(l.value) AS line_count
FROM (VALUES ('a'), ('b'), ('spark'), ('scala')) t(term)
LEFT JOIN l ON contains(l.value, t.term) GROUP BY t.term
"""
CACHE_REUSE_SQL = _LINES_CTE + """
SELECT t.term, count(l.value) AS line_count
FROM (VALUES ('spark'), ('scala')) t(term) LEFT JOIN l ON contains(l.value, t.term) GROUP BY t.term
"""
KEYWORD_COUNTS_PER_FILE_SQL = _LINES_CTE + """
SELECT tf.file_id, t.term, count(l.value) AS line_count
FROM text_files tf CROSS JOIN (VALUES ('spark'), ('scala')) t(term)
LEFT JOIN l ON l.file_id = tf.file_id AND contains(l.value, t.term)
GROUP BY tf.file_id, t.term
"""
DUPLICATE_TEXT_FILES_SQL = """
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_id,
       count(*) OVER (PARTITION BY content) AS n_copies
FROM text_files QUALIFY count(*) OVER (PARTITION BY content) > 1
"""
WORD_FREQUENCIES_SQL = """
SELECT word, count(*) AS occurrences, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest(regexp_split_to_array(content, '\\s+')) AS word FROM text_files)
WHERE word <> '' GROUP BY word
"""
