"""Keyword and word statistics over text lines.

Terms match as literal, case-sensitive substrings compared by code points:
no pattern characters, no word boundary, no normalization. A line counts
once per term however often the term occurs in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.columns import UNICODE_SPACE


def _contains(value: Column, term: str) -> Column:
    # Column.contains is a literal substring test (no regex, no LIKE wildcards).
    return value.contains(F.lit(term))


def lines_containing(lines: DataFrame, term: str, col: str = "value") -> DataFrame:
    """Lines that contain ``term`` literally."""
    return lines.where(_contains(F.col(col), term))


def keyword_line_counts(lines: DataFrame, terms: Sequence[str], col: str = "value") -> DataFrame:
    """``term, line_count`` for every term, all terms counted in one pass
    (one aggregate with a conditional count per term, then unpivoted).
    An unmatched term gives 0."""
    v = F.col(col)
    wide = lines.agg(*[F.count_if(_contains(v, t)).alias(f"_t{i}") for i, t in enumerate(terms)])
    rows = F.array(
        *[F.struct(F.lit(t).alias("term"), F.col(f"_t{i}").alias("line_count")) for i, t in enumerate(terms)]
    )
    return wide.select(F.inline(rows))


def _contains_term(term: str):
    """One-argument predicate for ``F.filter`` (a two-argument lambda would be
    read as (element, index))."""
    return lambda x: _contains(x, term)


def per_row_keyword_counts(line_arrays: Column, terms: Sequence[str]) -> Column:
    """Array of (term, line_count) structs for one array of lines, computed
    inside the row with higher-order functions (no explode, no shuffle)."""
    return F.array(
        *[
            F.struct(
                F.lit(t).alias("term"),
                F.size(F.filter(line_arrays, _contains_term(t))).cast("bigint").alias("line_count"),
            )
            for t in terms
        ]
    )


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters (Unicode white space),
    punctuation and case kept."""
    return F.filter(F.split(text, f"{UNICODE_SPACE}+", -1), lambda w: w != "")


def word_frequencies(docs: DataFrame, text_col: str, doc_col: str) -> DataFrame:
    """``word, occurrences, n_files``. Words are first counted per (word,
    document) with a map-side partial aggregate, then per word, so a common
    word never holds more than one row per document in flight."""
    exploded = docs.select(doc_col, F.explode(words(F.col(text_col))).alias("word"))
    per_doc = exploded.groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("n_files")
    )
