"""Labelled, keyed node tables.

Each label is its own versioned table (see ``versioned``) under
``<root>/label=<label>``, so writing one label never touches another. A node
is identified by its label and key columns.

Upsert rules, applied batch after batch in ascending batch order:

* new keys insert, matching keys update, nodes absent from a batch stay;
* within a batch the record with the greatest ``order_by`` value wins;
* a property that no record of a batch carries keeps its stored value for
  that batch; otherwise the winning record sets it, even to NULL;
* records with a NULL key are not applied (callers quarantine them first).

A version of a label holds one row per key and batch for the records that it
applied, so writing costs what the batch costs. Reading folds all versions:
for each key and property the value comes from the last record, in (batch,
order) order, whose batch carries the property. The result is that of applying
whole batches one by one, also when the records of a batch came in parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources import versioned

BATCH, HAS, LAST = "_batch", "_has_", "last_"


def label_table(root: str, label: str) -> str:
    return f"{root.rstrip('/')}/label={label}"


def per_batch(records: DataFrame, keys: Sequence[str], props: Sequence[str], order_by: str, batch_col: str) -> DataFrame:
    """Per key and batch: the properties and ``order_by`` of the last record, and
    whether any record writes each property. ``records`` may say so in
    ``_has_<prop>`` columns; without them every record carries every property."""
    flags = [F.max(F.col(HAS + p) if HAS + p in records.columns else F.lit(True)).alias(HAS + p) for p in props]
    last = F.max_by(F.struct(*props), F.col(order_by)).alias("_last")
    grouped = records.groupBy(*keys, F.col(batch_col).alias(BATCH)).agg(F.max(order_by).alias(LAST + order_by), last, *flags)
    return grouped.select(*keys, BATCH, LAST + order_by, "_last.*", *[HAS + p for p in props])


def fold(rows: DataFrame) -> DataFrame:
    """The current nodes from the rows of all versions: keys, properties, last_<order>."""
    props = [c.removeprefix(HAS) for c in rows.columns if c.startswith(HAS)]
    order = next(c for c in rows.columns if c.startswith(LAST))
    keys = [c for c in rows.columns if c not in (BATCH, order, *props) and not c.startswith(HAS)]
    carried = rows.groupBy(BATCH).agg(*[F.max(HAS + p).alias(f"_carried_{p}") for p in props])
    place = F.struct(BATCH, order)
    values = [F.max_by(p, F.when(F.col(f"_carried_{p}"), place)).alias(p) for p in props]
    return rows.join(carried, BATCH).groupBy(*keys).agg(*values, F.max(place)[order].alias(order))


def upsert_nodes(
    spark: SparkSession,
    root: str,
    label: str,
    records: DataFrame,
    keys: Sequence[str],
    props: Sequence[str],
    order_by: str,
    batch_col: str = "batch_id",
    marker: int | None = None,
) -> int:
    """Apply ``records`` to the ``label`` table as one new version; returns the
    version number. ``marker`` is stored in the commit log (the last batch
    applied) so a restarted job can resume after it."""
    any_null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = per_batch(records.where(~any_null_key), keys, props, order_by, batch_col)
    return versioned.commit(spark, label_table(root, label), rows, marker=marker)


def upsert_batches(
    spark: SparkSession,
    root: str,
    label: str,
    records: DataFrame,
    keys: Sequence[str],
    props: Sequence[str],
    order_by: str,
    batch_col: str,
    last_batch: int,
) -> int:
    """Apply ``records`` to the ``label`` table with a new version per batch, all
    written by one job; returns the last version number.

    Batches without a record to apply get no version. The marker of a version is
    its batch, that of the last one ``last_batch``."""
    records = records.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    batches = sorted(r[0] for r in records.select(batch_col).distinct().collect())
    if not batches:
        return upsert_nodes(spark, root, label, records, keys, props, order_by, batch_col, marker=last_batch)
    places = spark.createDataFrame([(b, i) for i, b in enumerate(batches, 1)], f"{BATCH} BIGINT, _place BIGINT")
    rows = per_batch(records, keys, props, order_by, batch_col).join(F.broadcast(places), BATCH)
    return versioned.commit_each(spark, label_table(root, label), rows, "_place", [*batches[:-1], last_batch], *keys)


def read_nodes(spark: SparkSession, root: str, label: str) -> DataFrame | None:
    """Every node of ``label`` with a ``label``
    column first; None when the label was never written."""
    rows = versioned.read_all(spark, label_table(root, label))
    if rows is None:
        return None
    df = fold(rows)
    return df.select(F.lit(label).alias("label"), *df.columns)


def last_marker(spark: SparkSession, root: str, label: str) -> int | None:
    """Marker of the latest commit of ``label`` (None when never written)."""
    last = versioned.latest(spark, label_table(root, label))
    return None if last is None else last[1]
