"""Column expressions used across the jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so the expressions stay inside whole-stage code generation
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for Unicode white space (the White_Space property).
UNICODE_SPACE = r"(?U)\s"

MICROS_PER_HOUR = 3_600_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int32_text(c: str | Column) -> Column:
    """True when the text is an optional minus sign followed by ASCII digits
    whose value fits a signed 32-bit integer, exactly as written (no spaces,
    no plus sign, no decimal point)."""
    c = _col(c)
    return c.rlike(r"^-?[0-9]+\z") & _try_cast(c, "int").isNotNull()


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def int32_or_null(c: str | Column) -> Column:
    """The 32-bit integer written in a text cell, or NULL when the cell is not
    an optional minus sign and digits within range."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), _try_cast(c, "int"))


def digits_only(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"^[0-9]+\z")


def first_field(array_col: str | Column, field: str) -> Column:
    """``field`` of element 0 of an array of structs, chosen by position.

    ``get`` returns NULL for an empty or NULL array whatever the ANSI setting,
    where ``array[0]`` would raise under ANSI mode."""
    return F.get(_col(array_col), 0).getField(field)


def extract_fields(paths: dict[str, str]) -> list[Column]:
    """Struct paths lifted to named columns, e.g. ``{"ID":
    "cve.CVE_data_meta.ID"}``. A NULL anywhere along a path gives NULL."""
    return [F.col(path).alias(alias) for alias, path in paths.items()]


def cvss_v3_band(score: str | Column) -> Column:
    """Severity band of a CVSS v3 base score: 0.0 NONE, 0.1-3.9 LOW,
    4.0-6.9 MEDIUM, 7.0-8.9 HIGH, 9.0-10.0 CRITICAL; NULL for NULL."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 0.1, "NONE")
        .when(s < 4.0, "LOW")
        .when(s < 7.0, "MEDIUM")
        .when(s < 9.0, "HIGH")
        .otherwise("CRITICAL")
    )


def score_bucket(score: str | Column) -> Column:
    """Score range label: negative, 0, 1-9, 10-99, 100-999, 1000+ or null."""
    s = _col(score)
    return (
        F.when(s.isNull(), "null")
        .when(s < 0, "negative")
        .when(s == 0, "0")
        .when(s < 10, "1-9")
        .when(s < 100, "10-99")
        .when(s < 1000, "100-999")
        .otherwise("1000+")
    )


def age_band(age: str | Column) -> Column:
    """Ten-year band 'N0-N9'; 'missing' for NULL, 'invalid' below 0 or above 120."""
    a = _col(age)
    low = F.floor(a / 10) * 10
    return (
        F.when(a.isNull(), "missing")
        .when((a < 0) | (a > 120), "invalid")
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    )


def city_key(city: str | Column) -> Column:
    """City folded for grouping: outer white space removed, inner runs of white
    space made one space, lower-cased; NULL when NULL or empty after trimming."""
    c = _col(city)
    trimmed = F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    folded = F.lower(F.regexp_replace(trimmed, rf"{UNICODE_SPACE}+", " "))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(folded)


def whitespace_only(c: str | Column) -> Column:
    """True for an empty string or one made only of white space."""
    return _col(c).rlike(rf"^{UNICODE_SPACE}*$")


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the
    session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def ntz_micros(ts: str) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ column, whatever the session time zone."""
    since = F.expr(f"CAST(CAST({ts} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    return (since * 1_000_000).cast("bigint")


def tag_key(tag: str | Column) -> Column:
    """A tag without outer white space and in lower case."""
    return F.lower(F.regexp_replace(_col(tag), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", ""))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours, fractions kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(MICROS_PER_HOUR)


def line_end_kind(content: str | Column) -> Column:
    """'LF', 'CRLF' or 'CR' when only that kind of line end occurs, 'mixed'
    for several kinds, 'none' when the text has no line end."""
    c = _col(content)
    has_crlf = c.contains("\r\n")
    has_lf = c.rlike(r"(^|[^\r])\n")
    has_cr = c.rlike(r"\r([^\n]|$)")
    kinds = has_crlf.cast("int") + has_lf.cast("int") + has_cr.cast("int")
    return (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(has_crlf, "CRLF")
        .when(has_lf, "LF")
        .otherwise("CR")
    )
