"""Users jobs against DuckDB reference SQL over the same tables."""

import os

import pytest

from lodestar.plans import users as U
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (U.count_by_key, U.COUNT_BY_KEY_SQL, False),
    (U.filter_at_least, U.FILTER_AT_LEAST_SQL, False),
    (U.count_filtered, U.COUNT_FILTERED_SQL, False),
    (U.project_columns, U.PROJECT_COLUMNS_SQL, False),
    (U.preview_rows, U.PREVIEW_ROWS_SQL, True),
    (U.profile_table, U.PROFILE_TABLE_SQL, False),
    (U.age_band_counts, U.AGE_BAND_COUNTS_SQL, False),
    (U.users_conflicting_ids, U.USERS_CONFLICTING_IDS_SQL, False),
    (U.city_counts_normalized, U.CITY_COUNTS_NORMALIZED_SQL, False),
    (U.users_report_cities, U.COUNT_BY_KEY_SQL, False),
    (U.users_dedup, U.USERS_DEDUP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


def test_report_counts_come_from_one_scan(spark):
    tables = os.path.join(data_root(), "odd")
    report = U.users_report(spark, U.users(spark, tables).select("id", "name", "age", "city"))
    counts = report.counts()
    assert counts["row_count"] == report.names_and_cities.count()
    assert counts["adult_count"] == report.adults.count()
    assert report.schema == "struct<id:bigint,name:string,age:int,city:string>"


def test_users_dedup_writes_conflicting_versions_aside(spark):
    tables = os.path.join(data_root(), "odd")
    clean = U.users_dedup(spark, tables)
    folder = clean.inputFiles()[0].rsplit("/users/", 1)[0]
    aside = spark.read.parquet(f"{folder}/conflicting_versions")
    expected = {r.id: r.n_versions for r in U.users_conflicting_ids(spark, tables).collect() if r.n_versions > 1}
    got = {r.id: r["count"] for r in aside.groupBy("id").count().collect()}
    assert got == expected
    assert clean.count() == clean.select("id").distinct().count()
