"""Text jobs against DuckDB reference SQL, plus edge cases on built rows."""

import os

import pytest

from lodestar.operators import text as txt
from lodestar.plans import text as X
from lodestar.sources.text import split_lines
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (X.scan_text_lines, X.SCAN_TEXT_LINES_SQL),
    (X.filter_contains, X.FILTER_CONTAINS_SQL),
    (X.count_keyword_lines, X.COUNT_KEYWORD_LINES_SQL),
    (X.keyword_line_report_job, X.KEYWORD_LINE_REPORT_SQL),
    (X.cache_reuse, X.CACHE_REUSE_SQL),
    (X.keyword_counts_per_file, X.KEYWORD_COUNTS_PER_FILE_SQL),
    (X.duplicate_text_files, X.DUPLICATE_TEXT_FILES_SQL),
    (X.word_frequencies, X.WORD_FREQUENCIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, tables), tables, sql)


def test_line_splitting_edge_cases(spark):
    files = spark.createDataFrame(
        [
            (1, "a\r\nb\r\n"),
            (2, "x\ry\n\nz"),
            (3, ""),
            (4, "\n"),
            (5, "only"),
            (6, "tab\t \n\n"),
        ],
        "file_id long, content string",
    )
    got = sorted((r.file_id, r.line_no, r.value) for r in split_lines(files).collect())
    assert got == [
        (1, 1, "a"), (1, 2, "b"),
        (2, 1, "x"), (2, 2, "y"), (2, 3, ""), (2, 4, "z"),
        (4, 1, ""),
        (5, 1, "only"),
        (6, 1, "tab\t "), (6, 2, ""),
    ]


def test_keyword_counts_are_literal_and_once_per_line(spark):
    lines = spark.createDataFrame(
        [("spark spark",), ("Spark.",), ("100%",), ("naïve scala",), ("",)], "value string"
    )
    got = {r.term: r.line_count for r in txt.keyword_line_counts(lines, ["spark", ".", "%", "naïve", "zz", "S"]).collect()}
    assert got == {"spark": 1, ".": 1, "%": 1, "naïve": 1, "zz": 0, "S": 1}


def test_keyword_counts_on_empty_input_are_zero(spark):
    empty = spark.createDataFrame([], "value string")
    got = {r.term: r.line_count for r in txt.keyword_line_counts(empty, ["a", "b"]).collect()}
    assert got == {"a": 0, "b": 0}


def test_line_stats_kinds(spark, tmp_path):
    path = str(tmp_path / "text_files.parquet")
    spark.createDataFrame(
        [(1, "p", "a\nb\n"), (2, "q", "a\r\nb"), (3, "r", "a\rb\r"), (4, "s", "a\nb\r\n"), (5, "t", "solo"), (6, "u", "")],
        "file_id long, path string, content string",
    ).write.parquet(path)
    got = {r.file_id: (r.n_lines, r.n_blank, r.max_line_chars, r.line_end) for r in X.text_line_stats(spark, str(tmp_path)).collect()}
    assert got == {
        1: (2, 0, 1, "LF"), 2: (2, 0, 1, "CRLF"), 3: (2, 0, 1, "CR"),
        4: (2, 0, 1, "mixed"), 5: (1, 0, 4, "none"), 6: (0, 0, 0, "none"),
    }
