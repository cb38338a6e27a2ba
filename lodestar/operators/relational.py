"""Counts, rankings, previews, unions, profiles and SQL over named tables.

All rankings are total orders: the caller's sort keys are followed by
tie-break columns, so the same input always gives the same rows. A global
``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those reach the final merge, so no full
sort or single-partition shuffle of the input happens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _sort_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, where: Column | None = None, alias: str = "row_count") -> DataFrame:
    """One row: the number of rows (optionally those passing ``where``),
    NULLs and repeated rows included; 0 when nothing matches."""
    src = df if where is None else df.where(where)
    return src.agg(F.count(F.lit(1)).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per distinct key; NULL is its own group. Plans as a partial
    (map-side) plus final hash aggregate, so a hot key costs one row per map
    partition in the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order)."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """``top_k`` plus a 1-based rank column. The window runs over the k
    surviving rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so each map partition sends at most k rows per group and a
    group holding a large share of the data does not land whole in one task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def most_frequent(df: DataFrame, col: str, k: int = 5, alias: str = "frequency") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with their counts,
    ties by value ascending."""
    counts = count_by(df.where(F.col(col).isNotNull()), [col], alias)
    return top_k(counts, [F.desc(alias), F.asc(col)], k)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """A bounded preview of ``n`` rows, in a fixed order when ``order_by`` is given."""
    if order_by:
        return df.orderBy(*[_sort_col(c) for c in order_by]).limit(n)
    return df.limit(n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by position, keeping duplicates. String and non-string
    columns at the same position are rejected up front rather than cast."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    first = dfs[0].schema
    for other in dfs[1:]:
        if len(other.schema) != len(first):
            raise ValueError("union_all inputs differ in column count")
        for a, b in zip(first.fields, other.schema.fields):
            if (a.dataType.typeName() == "string") != (b.dataType.typeName() == "string"):
                raise ValueError(f"union_all column {a.name}: {a.dataType} vs {b.dataType}")
    return reduce(DataFrame.union, dfs)


def explode_records(df: DataFrame, array_col: str, alias: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``array_col`` (named ``alias``) with the
    ``keep`` columns; an empty or NULL array gives no row, a NULL element a
    NULL row. Runs as a generator inside the scan stage."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def profile(df: DataFrame) -> DataFrame:
    """One scan: per column its name, type, the row count and its non-NULL
    count (column_name, data_type, row_count, non_null_count)."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def run_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, replacing
    any earlier view of that name, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per key, the ``columns`` of the row that is greatest by ``order``
    (NULL lowest). One hash aggregate over a struct, no window: only the
    running maximum per key is kept."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys])


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (``<=>``), keeping one
    copy of each key column. Spark still plans this as a hash or sort-merge
    join on the keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti"):
        return joined.drop(*[f"_r_{k}" for k in keys])
    fixed = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*fixed, *rest)
