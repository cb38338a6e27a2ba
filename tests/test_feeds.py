"""Feed jobs against a brute-force Python reading of the same bodies."""

import os
from collections import Counter

import pandas as pd
import pytest

from lodestar.plans import feeds as FD
from tests import feeds_brute as ref
from tests.conftest import data_root

FLAT = ["ID", "Description", "baseScore", "baseSeverity", "exploitabilityScore", "impactScore"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def frame(tables):
    return pd.read_parquet(os.path.join(tables, "cve_feed_files.parquet"))


@pytest.fixture(scope="module")
def expected_items(frame):
    return ref.items(frame)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_feed_check(spark, tables, frame):
    exp = {int(f): ref.problem(b) for f, b in zip(frame.file_id, frame.body)}
    got = {r.file_id: r.problem for r in FD.cve_feed_check(spark, tables).collect()}
    assert got == {k: v for k, v in exp.items() if v is not None}
    multi = {r.file_id: (r.valid, r.n_items) for r in FD.scan_json_multiline(spark, tables).collect()}
    for f, b in zip(frame.file_id, frame.body):
        p = ref.problem(b)
        valid = p in (None, "empty_items")
        assert multi[int(f)][0] == valid
        assert multi[int(f)][1] == (len(__import__("json").loads(b)["CVE_Items"]) if valid else None)


def test_flatten(spark, tables, expected_items):
    assert rows(FD.cve_flatten(spark, tables)) == Counter(tuple(i[c] for c in FLAT) for i in expected_items)
    assert rows(FD.explode_array(spark, tables)) == Counter((i["file_id"], i["item_pos"], i["ID"]) for i in expected_items)
    assert rows(FD.project_nested(spark, tables)) == Counter((i["ID"], i["baseScore"], i["baseSeverity"]) for i in expected_items)
    assert rows(FD.array_first_field(spark, tables)) == Counter((i["ID"], i["Description"]) for i in expected_items)


def test_union_keeps_split_year_twice(spark, tables, expected_items):
    exp = Counter((i["ID"], i["baseScore"]) for i in expected_items if i["feed_year"] <= 2013)
    exp += Counter((i["ID"], i["baseScore"]) for i in expected_items if i["feed_year"] >= 2013)
    assert rows(FD.union_all(spark, tables)) == exp


def test_etl_output_round_trip(spark, tables, expected_items):
    assert rows(FD.cve_feed_etl(spark, tables)) == Counter(tuple(i[c] for c in FLAT) for i in expected_items)


def test_yearly_counts(spark, tables, frame):
    got = {r.feed_year: (r.n_files, r.n_valid_files, r.n_items) for r in FD.scan_yearly_feeds(spark, tables).collect()}
    exp = {}
    import json

    for y, b in zip(frame.feed_year, frame.body):
        p = ref.problem(b)
        nf, nv, ni = exp.get(int(y), (0, 0, 0))
        ok = p in (None, "empty_items")
        exp[int(y)] = (nf + 1, nv + ok, ni + (len(json.loads(b)["CVE_Items"]) if ok else 0))
    assert got == exp


def test_year_reports(spark, tables, expected_items):
    sev = Counter((i["feed_year"], i["baseSeverity"]) for i in expected_items)
    assert {(r.feed_year, r.severity): r.n_items for r in FD.cve_severity_by_year(spark, tables).collect()} == dict(sev)
    stats = {r.feed_year: r for r in FD.cve_score_stats_by_year(spark, tables).collect()}
    for y in {i["feed_year"] for i in expected_items}:
        its = [i for i in expected_items if i["feed_year"] == y]
        scores = [i["baseScore"] for i in its if i["baseScore"] is not None]
        r = stats[y]
        assert r.n_items == len(its) and r.n_with_v3 == sum(i["has_v3"] for i in its)
        assert r.max_base_score == (max(scores) if scores else None)
        assert (r.avg_base_score is None) == (not scores)
        if scores:
            assert abs(r.avg_base_score - sum(scores) / len(scores)) < 1e-9


def test_id_reports(spark, tables, expected_items):
    with_id = [i for i in expected_items if i["ID"] is not None]
    occ = Counter(i["ID"] for i in with_id)
    dup = {r.ID: (r.n_occurrences, r.n_files, r.first_year, r.last_year) for r in FD.cve_duplicate_ids(spark, tables).collect()}
    exp = {}
    for k, n in occ.items():
        if n > 1:
            its = [i for i in with_id if i["ID"] == k]
            exp[k] = (n, len({i["file_id"] for i in its}), min(i["feed_year"] for i in its), max(i["feed_year"] for i in its))
    assert dup == exp
    latest = {r.ID: tuple(r)[1:] for r in FD.cve_latest_by_id(spark, tables).collect()}
    best = {}
    for i in with_id:
        key = (i["feed_year"], i["fetchedAt"], i["file_id"], i["item_pos"])
        if i["ID"] not in best or key > best[i["ID"]][0]:
            best[i["ID"]] = (key, (i["file_id"], i["feed_year"], i["Description"], i["baseScore"], i["baseSeverity"]))
    assert latest == {k: v[1] for k, v in best.items()}
    merged = {r.ID: tuple(r)[1:] for r in FD.cve_incremental_merge(spark, tables).collect()}
    best = {}
    for i in with_id:
        key = (i["fetchedAt"], i["file_id"], i["item_pos"])
        if i["ID"] not in best or key > best[i["ID"]][0]:
            best[i["ID"]] = (key, (i["file_id"], *[i[c] for c in FLAT[1:]]))
    assert merged == {k: v[1] for k, v in best.items()}


def band(s):
    if s is None:
        return None
    return "NONE" if s < 0.1 else "LOW" if s < 4 else "MEDIUM" if s < 7 else "HIGH" if s < 9 else "CRITICAL"


def test_severity_check_and_rankings(spark, tables, expected_items):
    exp = {
        (i["file_id"], i["item_pos"]): (i["ID"], i["baseScore"], i["baseSeverity"], band(i["baseScore"]))
        for i in expected_items
        if i["has_cvss"] and i["baseSeverity"] != band(i["baseScore"])
    }
    got = {(r.file_id, r.item_pos): (r.ID, r.baseScore, r.baseSeverity, r.expected) for r in FD.cve_severity_check(spark, tables).collect()}
    assert got == exp
    best = {}
    for i in expected_items:
        if i["ID"] is not None and i["baseScore"] is not None:
            best[i["ID"]] = max(best.get(i["ID"], -1), i["baseScore"])
    top = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.ID, r.baseScore) for r in sorted(FD.cve_top_critical(spark, tables).collect())]
    assert got == [(n + 1, k, v) for n, (k, v) in enumerate(top)]
    hits = Counter(i["ID"] for i in expected_items if i["ID"] is not None and i["Description"] is not None and "sql injection" in i["Description"].lower())
    assert {r.ID: r.n_matches for r in FD.cve_keyword_search(spark, tables).collect()} == dict(hits)


def test_description_languages(spark, tables, expected_items):
    entries = Counter(l for i in expected_items for l in i["langs"])
    firsts = Counter(i["langs"][0] for i in expected_items if i["langs"])
    got = {r.lang: (r.n_entries, r.n_first) for r in FD.cve_description_languages(spark, tables).collect()}
    assert got == {k: (entries[k], firsts.get(k, 0)) for k in entries}


def test_incremental_merge_reruns_and_late_files(spark, tables, frame, expected_items, tmp_path):
    from pyspark.sql import functions as F

    from lodestar.sources import versioned

    files = FD.feed_files(spark, tables)
    table = str(tmp_path / "merged")
    ordered = sorted(zip(frame.fetchedAt, frame.file_id))
    first_half = [int(f) for _, f in ordered[: len(ordered) // 2]]
    FD.merge_feed_files(spark, files.where(F.col("file_id").isin(first_half)), table)
    FD.merge_feed_files(spark, files, table)
    once = Counter(tuple(r) for r in versioned.read_version(spark, table).collect())
    FD.merge_feed_files(spark, files, table)
    assert Counter(tuple(r) for r in versioned.read_version(spark, table).collect()) == once
    best = {}
    for i in expected_items:
        if i["ID"] is None:
            continue
        key = (i["fetchedAt"], i["file_id"], i["item_pos"])
        if i["ID"] not in best or key > best[i["ID"]][0]:
            best[i["ID"]] = (key, i["file_id"])
    got = {r.ID: r.file_id for r in versioned.read_version(spark, table).collect()}
    assert got == {k: v[1] for k, v in best.items()}
