"""Text models: held-out quality recomputed from the raw tables."""

import os
import re
from collections import Counter

import pandas as pd
import pytest

from lodestar.plans import learning as L
from tests import feeds_brute as ref
from tests.conftest import data_root

SEVERITIES = {"LOW", "MEDIUM", "HIGH", "CRITICAL"}


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def feed_items(tables):
    return [i for i in ref.items(pd.read_parquet(os.path.join(tables, "cve_feed_files.parquet"))) if i["ID"] is not None]


def held(cve_id):
    m = re.search(r"-([0-9]+)$", cve_id)
    return bool(m) and int(m.group(1)) % 5 == 0


def test_severity_beats_majority(spark, tables, feed_items):
    pred = {r.ID: r.predicted_severity for r in L.cve_severity_classifier(spark, tables).collect()}
    assert pred.keys() == {i["ID"] for i in feed_items}
    assert set(pred.values()) <= SEVERITIES
    train = Counter(i["baseSeverity"] for i in feed_items if i["baseSeverity"] in SEVERITIES and not held(i["ID"]))
    test = [i for i in feed_items if i["baseSeverity"] in SEVERITIES and held(i["ID"])]
    acc = sum(pred[i["ID"]] == i["baseSeverity"] for i in test) / len(test)
    assert acc >= max(train.values()) / sum(train.values()) + 0.10


def test_score_regression_beats_mean(spark, tables, feed_items):
    pred = {r.ID: r.predicted_score for r in L.cve_base_score_regression(spark, tables).collect()}
    assert pred.keys() == {i["ID"] for i in feed_items}
    assert all(0.0 <= v <= 10.0 for v in pred.values())
    train = [i["baseScore"] for i in feed_items if i["baseScore"] is not None and not held(i["ID"])]
    mean = sum(train) / len(train)
    test = [i for i in feed_items if i["baseScore"] is not None and held(i["ID"])]
    mae = sum(abs(pred[i["ID"]] - i["baseScore"]) for i in test) / len(test)
    base = sum(abs(mean - i["baseScore"]) for i in test) / len(test)
    assert mae <= 0.8 * base


def test_tag_suggestion_beats_majority(spark, tables):
    p = pd.read_parquet(os.path.join(tables, "posts.parquet")).drop_duplicates()
    q = p[(p.postTypeId == 1) & p.title.notna()].copy()
    q["label"] = q.tag.str.strip().str.lower().where(lambda s: s != "")
    got = {r.id: r.suggested_tag for r in L.question_tag_suggestion(spark, tables).collect()}
    targets = set(q[(q.id % 5 == 0) | q.label.isna()].id)
    assert got.keys() == targets
    train = q[(q.id % 5 != 0) & q.label.notna()]
    assert set(got.values()) <= set(train.label)
    test = q[(q.id % 5 == 0) & q.label.notna()]
    acc = sum(got[i] == lab for i, lab in zip(test.id, test.label)) / len(test)
    assert acc >= train.label.value_counts().iloc[0] / len(train) + 0.10
