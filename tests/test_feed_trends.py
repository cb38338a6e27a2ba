"""Weakness trends and score changes of vulnerabilities against Python over the same bodies."""

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from lodestar.plans import feeds as P
from tests.compare import normalized
from tests.conftest import data_root
from tests.feeds_brute import _get, items


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_changes_between_downloads(spark, scale):
    tables = os.path.join(data_root(), scale)
    last = {}
    for it in items(pd.read_parquet(f"{tables}/cve_feed_downloads.parquet")):
        if it["ID"] is not None:
            last[it["fetchedAt"], it["file_id"], it["ID"]] = it["baseScore"]
    seen, expected = {}, []
    for (_, file_id, name), score in sorted(last.items()):
        if name in seen and seen[name] != score:
            change = None if None in (score, seen[name]) else score - seen[name]
            expected.append((name, file_id, seen[name], score, change))
        seen[name] = score
    got = P.cve_score_drift(spark, tables).drop("fetchedAt").collect()
    assert expected and normalized(got) == normalized(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weaknesses_of_latest_items(spark, scale):
    tables = os.path.join(data_root(), scale)
    files = pd.read_parquet(f"{tables}/cve_feed_files.parquet").drop_duplicates()
    bodies = dict(zip(files.file_id, files.body))
    latest = {}
    for it in sorted(items(files), key=lambda i: (i["feed_year"], i["fetchedAt"], i["file_id"], i["item_pos"])):
        latest[it["ID"]] = it
    scores = defaultdict(list)
    for name, it in latest.items():
        if name is None:
            continue
        raw = json.loads(bodies[it["file_id"]])["CVE_Items"][it["item_pos"]]
        listed = _get(raw, "cve", "problemtype", "problemtype_data") or []
        names = {d.get("value") for p in listed for d in (p.get("description") or [])} - {None}
        for weakness in names or {None}:
            scores[it["feed_year"], weakness].append(it["baseScore"])
    expected = []
    for key, values in scores.items():
        known = [v for v in values if v is not None]
        expected.append((*key, len(values), sum(known) / len(known) if known else None))
    got = P.cve_weakness_trend(spark, tables).collect()
    assert any(r.weakness for r in got) and normalized(got) == normalized(expected)


def test_weaknesses_of_odd_values(spark):
    texts = [None, "7", '{"problemtype_data": []}', '{"problemtype_data": [{}, {"description": [{"value": "CWE-1"}, {"value": null}, {"value": "CWE-1"}]}]}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    from lodestar.sources.feeds import weaknesses

    got = [r.w or [] for r in rows.select("i", weaknesses("t").alias("w")).orderBy("i").collect()]
    assert got == [[], [], [], ["CWE-1"]]
