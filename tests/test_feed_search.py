"""Ranked search against a full scan in Python."""

import math
import os
from collections import Counter

import pandas as pd
import pytest
import regex

from lodestar.operators import search
from lodestar.plans import feed_search as P
from tests.conftest import data_root
from tests.feeds_brute import items


def split(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text)]


def full_scan(texts, searches, k=10):
    counts = {key: Counter(split(t)) for key, t in texts.items() if t is not None}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    out = []
    for asked in searches:
        scores = {}
        for word in set(split(asked)):
            holders = [key for key, c in counts.items() if c[word]]
            rarity = math.log(1 + (len(counts) - len(holders) + 0.5) / (len(holders) + 0.5))
            for key in holders:
                f, length = counts[key][word], counts[key].total()
                scores[key] = scores.get(key, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
        best = sorted((-round(s, 6), key) for key, s in scores.items())[:k]
        out += [(asked, i, key, -s) for i, (s, key) in enumerate(best, 1)]
    return sorted(out)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def same(got, want):
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_ten_equal_a_full_scan_also_when_files_come_later(spark, scale, tmp_path):
    tables = os.path.join(data_root(), scale)
    frame = pd.read_parquet(f"{tables}/cve_feed_files.parquet")
    latest = {}
    for it in sorted(items(frame), key=lambda i: (i["feed_year"], i["fetchedAt"], i["file_id"], i["item_pos"])):
        if it["ID"] is not None:
            latest[it["ID"]] = it["Description"]
    want = full_scan(latest, P.SEARCHES)
    assert len(want) >= 10
    same(rows(P.cve_ranked_search(spark, tables)), want)

    files, folder = P.feed_files(spark, tables), str(tmp_path)
    P.add_feed_files(spark, files.where("feed_year % 2 = 0"), folder)
    old = {p: p.read_bytes() for p in (tmp_path / "index" / "data").rglob("*.parquet")}
    P.add_feed_files(spark, files, folder)
    P.add_feed_files(spark, files, folder)
    assert old and all(p.read_bytes() == content for p, content in old.items())
    same(rows(P.search_descriptions(spark, folder)), want)


def test_texts_that_change_vanish_or_tie(spark, tmp_path):
    index, schema = str(tmp_path / "index"), "id STRING, day INT, text STRING"
    first = {"a": "Red fox", "b": "red RED hen", "c": "fox", "d": "", "e": "Ärger 7x", "f": "red fox"}
    second = {"a": "blue hen", "c": None, "g": "red fox"}
    for day, texts in enumerate([first, second, second]):
        search.add_texts(spark, index, spark.createDataFrame([(k, min(day, 1), t) for k, t in texts.items()], schema), "id", "text", ["day"])
    asked = ["fox red", "RED fox red", "ärger", "7x", "absent", "", "hen"]
    got = rows(search.search(spark, index, [*asked, "hen"], 3))
    same(got, full_scan(first | second, asked, 3))
    assert [r[2] for r in got if r[0] == "fox red"] == ["f", "g", "b"]


def test_words_are_counted_within_each_text(spark):
    texts = spark.createDataFrame([(["b", "a", "b", "B", "b"],), ([],), (None,)], "words array<string>")
    got = [r[0] and [tuple(w) for w in r[0]] for r in texts.select(search.counted("words")).collect()]
    assert got == [[("B", 1), ("a", 1), ("b", 3)], [], None]
