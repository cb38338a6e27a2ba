"""Jobs over the ``users`` table.

Rows may repeat and ids may recur with other ages and cities; city is free
text. Grouping compares values exactly unless a job says it folds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import age_band, city_key
from lodestar.operators import relational as rel
from lodestar.sources import reports
from lodestar.sources.tables import USERS, read_table, table_path
from lodestar.workspace import run_folder

USER_COLUMNS = ["id", "name", "age", "city", "signupDate"]
# The declared columns of a users report.
REPORT_SCHEMA = "id BIGINT, name STRING, age INT, city STRING"
ADULT_AGE = 25

CITY_COUNTS_QUERY = "SELECT city, count(*) AS user_count FROM users GROUP BY city"


def users(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, USERS)


def count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per city as stored; NULL city is its own group."""
    return rel.count_by(users(spark, tables).select("city"), ["city"], "user_count")


def users_at_least(df: DataFrame, age: int = ADULT_AGE) -> DataFrame:
    """Rows with ``age >= age``; NULL ages drop out. Pushed into the scan."""
    return df.where(F.col("age") >= age)


def filter_at_least(spark: SparkSession, tables: str, bound: int = ADULT_AGE) -> DataFrame:
    """All columns of users aged ``bound`` or more, the bound inclusive."""
    return users_at_least(users(spark, tables), bound)


def count_filtered(spark: SparkSession, tables: str, bound: int = ADULT_AGE) -> DataFrame:
    """Number of users rows aged ``bound`` or more (0 when none)."""
    return rel.count_rows(users(spark, tables), where=F.col("age") >= bound)


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """name and city of every users row, repeats kept."""
    return users(spark, tables).select("name", "city")


def preview_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` users rows ordered by id, signupDate, name, age, city
    (ascending, NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ["id", "signupDate", "name", "age", "city"]]
    return rel.preview(users(spark, tables), n, order)


def profile_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of users: name, type, row count and non-NULL count, in one scan."""
    return rel.profile(users(spark, tables))


def city_counts_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Users per city after folding case and white space, with the number
    of distinct stored spellings in each group."""
    u = users(spark, tables).select("city", city_key("city").alias("city_key"))
    return u.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("user_count"), F.count_distinct("city").alias("n_spellings")
    )


def age_band_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Users per ten-year age band, with 'missing' and 'invalid' ages apart."""
    return rel.count_by(users(spark, tables).select(age_band("age").alias("band")), ["band"], "user_count")


def users_conflicting_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids on more than one row: rows per id and distinct versions of the row
    (NULLs compare equal). Two hash aggregates, both with map-side partials."""
    versions = users(spark, tables).groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_id.where(F.col("n_rows") > 1).select("id", F.col("n_rows").cast("bigint"), "n_versions")


def latest_users(df: DataFrame) -> DataFrame:
    """One row per user id: the row with the latest signupDate; ties by the
    greatest name, age, city (NULL lowest). One hash aggregate by id."""
    order = [F.col(c) for c in ["signupDate", "name", "age", "city"]]
    return rel.latest_per_key(df, ["id"], order, USER_COLUMNS).select(*USER_COLUMNS)


def users_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Writes a clean users table (one row per id, latest signup) and, aside,
    every distinct version of ids that have several; returns the clean
    table as written."""
    folder = run_folder(spark, "users_dedup")
    u = users(spark, tables)
    reports.write_table(latest_users(u), folder, "users")
    versions = u.distinct()
    n_versions = versions.groupBy("id").agg(F.count(F.lit(1)).alias("n_versions")).where(F.col("n_versions") > 1)
    reports.write_table(versions.join(n_versions, "id"), folder, "conflicting_versions")
    return spark.read.parquet(f"{folder}/users")


@dataclass
class UsersReport:
    """The users report: every part is a lazy DataFrame."""

    schema: str
    row_count: DataFrame
    adults: DataFrame
    adult_count: DataFrame
    names_and_cities: DataFrame
    city_counts: DataFrame

    source: DataFrame

    def counts(self) -> dict[str, int]:
        """Total and adult row counts from one scan."""
        row = self.source.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("age") >= ADULT_AGE).alias("adult_count")
        ).first()
        return {"row_count": row["row_count"], "adult_count": row["adult_count"]}


def users_report(spark: SparkSession, u: DataFrame) -> UsersReport:
    """Report on users with the columns id, name, age, city: total row
    count and schema, users aged 25 or more and their count, name and city of
    every row, and users per city (the returned table of ``users_report_cities``).
    The per-city count runs as SQL over the view ``users``."""
    adults = users_at_least(u)
    cities = rel.run_sql(spark, CITY_COUNTS_QUERY, {"users": u})
    return UsersReport(
        schema=u.schema.simpleString(),
        row_count=rel.count_rows(u),
        adults=adults,
        adult_count=rel.count_rows(adults),
        names_and_cities=u.select("name", "city"),
        city_counts=cities,
        source=u,
    )


def write_report(spark: SparkSession, u: DataFrame, folder: str) -> UsersReport:
    """Writes the report's sections under ``folder``: ``summary`` (row
    count, count aged 25 or more, schema; one scan), ``adults`` and
    ``names_and_cities`` tables, and ``city_counts``."""
    report = users_report(spark, u)
    reports.write_summary(spark, folder, "summary", {**report.counts(), "schema": report.schema})
    reports.write_table(report.adults, folder, "adults")
    reports.write_table(report.names_and_cities, folder, "names_and_cities")
    reports.write_table(report.city_counts, folder, "city_counts")
    return report


def users_report_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the users report and returns its per-city section as written."""
    folder = run_folder(spark, "users_report")
    write_report(spark, spark.read.schema(REPORT_SCHEMA).parquet(table_path(tables, USERS)), folder)
    return spark.read.parquet(f"{folder}/city_counts")


def scan_csv_header(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A users CSV file with a header line, bound by position to id, name,
    age, city; the header's names are skipped and ignored. A quote inside a
    quoted value is written twice. Set ``multiline``
    when quoted values may hold line ends (each file is then one task)."""
    return spark.read.schema(REPORT_SCHEMA).csv(path, header=True, enforceSchema=True, multiLine=multiline, escape='"')


# --- reference SQL (DuckDB dialect) over the raw ``users`` table ---

COUNT_BY_KEY_SQL = "SELECT city, count(*) AS user_count FROM users GROUP BY city"
FILTER_AT_LEAST_SQL = "SELECT * FROM users WHERE age >= 25"
COUNT_FILTERED_SQL = "SELECT count(*) AS row_count FROM users WHERE age >= 25"
PROJECT_COLUMNS_SQL = "SELECT name, city FROM users"
PREVIEW_ROWS_SQL = """
SELECT * FROM users ORDER BY id NULLS FIRST, signupDate NULLS FIRST, name NULLS FIRST,
  age NULLS FIRST, city NULLS FIRST LIMIT 5
"""
PROFILE_TABLE_SQL = """
SELECT 'id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(id) AS non_null_count FROM users
UNION ALL SELECT 'name', 'string', count(*), count(name) FROM users
UNION ALL SELECT 'age', 'int', count(*), count(age) FROM users
UNION ALL SELECT 'city', 'string', count(*), count(city) FROM users
UNION ALL SELECT 'signupDate', 'timestamp', count(*), count(signupDate) FROM users
"""
AGE_BAND_COUNTS_SQL = """
SELECT CASE WHEN age IS NULL THEN 'missing' WHEN age < 0 OR age > 120 THEN 'invalid'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS band,
       count(*) AS user_count
FROM users GROUP BY ALL
"""
USERS_CONFLICTING_IDS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT (id, name, age, city, signupDate)) AS n_versions
FROM users GROUP BY id HAVING count(*) > 1
"""
CITY_COUNTS_NORMALIZED_SQL = """
SELECT CASE WHEN trim(city) = '' THEN NULL ELSE lower(regexp_replace(trim(city), '\\s+', ' ', 'g')) END AS city_key,
       count(*) AS user_count, count(DISTINCT city) AS n_spellings
FROM users GROUP BY 1
"""
USERS_DEDUP_SQL = """
SELECT id, name, age, city, signupDate FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY signupDate DESC, name DESC NULLS LAST,
                               age DESC NULLS LAST, city DESC NULLS LAST) AS rn
  FROM users) r
WHERE rn = 1
"""
