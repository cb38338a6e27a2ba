"""Person records and node store against a record-by-record Python replay."""

import os

import pandas as pd
import pytest
from lodestar.sources import nodes
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _rows(tables):
    df = pd.read_parquet(os.path.join(tables, "person_records.parquet"))
    return list(zip(df.record_id, df.batch_id, df.line))


def test_upsert_rules_on_built_batches(spark, tmp_path):
    # Made-up records covering insert, update, untouched node, update to NULL,
    # a property absent from a whole batch, duplicate keys and a NULL key.
    schema = "name string, surname string, age long, city string, record_id long, batch_id long, _has_age boolean, _has_city boolean"
    b1 = spark.createDataFrame(
        [("a", "x", 30, "Paris", 1, 1, True, True), ("b", "y", 40, "Rome", 2, 1, True, True),
         ("a", "x", 31, "Lyon", 3, 1, True, True), (None, "z", 1, None, 4, 1, True, False)],
        schema,
    )
    b2 = spark.createDataFrame(
        [("a", "x", None, None, 5, 2, True, False), ("c", "w", 20, None, 6, 2, True, False)], schema
    )
    store = str(tmp_path / "store")
    nodes.upsert_nodes(spark, store, "P", b1, ["name", "surname"], ["age", "city"], "record_id")
    nodes.upsert_nodes(spark, store, "Q", b1, ["name", "surname"], ["age", "city"], "record_id")
    nodes.upsert_nodes(spark, store, "P", b2, ["name", "surname"], ["age", "city"], "record_id")
    got = {(r.name, r.surname): (r.age, r.city, r.last_record_id) for r in nodes.read_nodes(spark, store, "P").collect()}
    assert got == {("a", "x"): (None, "Lyon", 5), ("b", "y"): (40, "Rome", 2), ("c", "w"): (20, None, 6)}
    other = {(r.name, r.surname) for r in nodes.read_nodes(spark, store, "Q").collect()}
    assert other == {("a", "x"), ("b", "y")}
