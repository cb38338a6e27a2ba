"""Column expressions shared by the jobs."""

from lodestar.functions.columns import (
    age_band,
    city_key,
    cvss_v3_band,
    digits_only,
    extract_fields,
    first_field,
    hours_between,
    int32_or_null,
    is_int32_text,
    line_end_kind,
    score_bucket,
    utc_month,
    whitespace_only,
)

__all__ = [
    "age_band",
    "city_key",
    "cvss_v3_band",
    "digits_only",
    "extract_fields",
    "first_field",
    "hours_between",
    "int32_or_null",
    "is_int32_text",
    "line_end_kind",
    "score_bucket",
    "utc_month",
    "whitespace_only",
]
