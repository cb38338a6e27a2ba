"""Inputs that are easy to misread. All documents, lines and posts are made up for the tests."""

import datetime as dt
import json

import pytest
from lodestar.sources import feeds, nodes, versioned
from lodestar.streaming import jobs


def item(score):
    return {"cve": {"CVE_data_meta": {"ID": "C-1"}}, "impact": {"baseMetricV3": {"cvssV3": {"baseScore": score}}}}


BODIES = {
    json.dumps({"CVE_Items": [item("7.5"), item("high"), item(5.1)]}): (None, [7.5, None, 5.1]),
    json.dumps({"CVE_Items": [{**item(1), "impact": "none"}, item(2)]}): (None, [None, 2.0]),
    json.dumps({"CVE_Items": [5, item(3)]}): (None, [None, 3.0]),
    '{"CVE_Items": {}}': ("no_items", None),
    '{"CVE_Items": null}': ("no_items", None),
    "{}": ("no_items", None),
    "[]": ("no_items", None),
    "5": ("no_items", None),
    ' {"CVE_Items": []}\n': ("empty_items", []),
    '{"CVE_Items": []} {"CVE_Items": []}': ("invalid_json", None),
    '{"CVE_Items": []}, {"CVE_Items": []}': ("invalid_json", None),
    '{"CVE_Items": []}}': ("invalid_json", None),
    '{"CVE_Items": [{"cve": ': ("invalid_json", None),
    "{'CVE_Items': []}": ("invalid_json", None),
    "": ("invalid_json", None),
}


def test_a_feed_is_judged_by_its_json_and_not_by_its_types(spark):
    files = spark.createDataFrame(list(enumerate(BODIES)), "file_id BIGINT, body STRING")
    parsed = feeds.parsed_files(files, keep=("file_id",))
    got = {r.file_id: (r.problem, r.n_items) for r in parsed.collect()}
    assert got == {i: (p, None if s is None else len(s)) for i, (p, s) in enumerate(BODIES.values())}
    items = feeds.explode_items(parsed, keep=("file_id",)).select("file_id", "item_pos", *feeds.flat_columns()).collect()
    assert {(r.file_id, r.item_pos): r.baseScore for r in items} == {
        (i, k): x for i, (_, s) in enumerate(BODIES.values()) for k, x in enumerate(s or [])
    }


LINES = {
    '{"name": "A", "surname": "B", "age": "12"}': ("A", 12, False),
    ' {"age": 1.5, "name": "A", "surname": "B"} ': ("A", None, False),
    '{"name": "A", "x": {"y": [1]}, "surname": "B"}': ("A", None, False),
    '{"name": "A"} {"name": "B"}': (None, None, True),
    '{"name": "A"}}': (None, None, True),
    "{'name': 'A'}": (None, None, True),
    '[{"name": "A"}]': (None, None, True),
    "null": (None, None, True),
    "": (None, None, True),
    '{"name": "A"': (None, None, True),
}


def posts(spark, rows):
    start = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(i, 1, None, None, 0, "t", 1, start, start + dt.timedelta(hours=h), None) for i, h in rows], jobs.POSTS_SCHEMA
    )


def test_late_posts_arrive_in_any_order(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    for part in ([(1, 2000), (1, 2000), (2, 1)], [(3, 30), (1, 2000)], [(4, 25)]):
        posts(spark, part).coalesce(1).write.mode("append").parquet(source)
        jobs.start_late_posts(spark.readStream.schema(jobs.POSTS_SCHEMA).parquet(source), out, state).awaitTermination()
    assert sorted((r.id, r.delay_hours) for r in jobs.read_late_posts(spark, out).collect()) == [(1, 2000.0), (3, 30.0), (4, 25.0)]


def test_an_unreadable_log_does_not_reset_a_table(spark, tmp_path):
    table = str(tmp_path / "table")
    versioned.commit(spark, table, spark.range(3))
    assert versioned.latest(spark, str(tmp_path / "new")) is None
    with pytest.raises(Exception, match="(?i)scheme"):
        versioned.latest(spark, "nosuchscheme://table")
    assert versioned.read_version(spark, table).count() == 3
