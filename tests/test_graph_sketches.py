"""Graph iterations and sketches against brute-force Python versions."""

import re
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from lodestar.operators import graph
from lodestar.plans import posts as P
from tests.compare import duck_rows
from tests.conftest import data_root


def brute_roots(parent):
    out = {}
    for start in parent:
        seen, cur, depth = {start}, start, 0
        while True:
            p = parent[cur]
            if p is None:
                out[start] = (cur, depth, "root" if depth == 0 else "ok")
                break
            if p not in parent:
                out[start] = (None, None, "broken")
                break
            if p in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_resolve_roots_on_built_chains(spark):
    # Made-up links: a chain, a broken link, a 3-cycle, a tail into the cycle, a self-loop.
    links = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 9, 9: 7, 10: 7, 11: 11, 12: None}
    df = spark.createDataFrame(list(links.items()), "id long, parent long")
    got = {r.id: (r.root_id, r.depth, r.status) for r in graph.resolve_roots(df).collect()}
    assert got == brute_roots(links)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_thread_roots_match_brute_force(spark, scale):
    tables = os.path.join(data_root(), scale)
    p = pd.read_parquet(os.path.join(tables, "posts.parquet"), columns=["id", "parentId"])
    parent = {}
    for i, par in zip(p.id, p.parentId):
        i = int(i)
        par = None if pd.isna(par) else int(par)
        if i not in parent or (par is not None and (parent[i] is None or par < parent[i])):
            parent[i] = par if i not in parent or parent[i] is None else min(parent[i], par) if par is not None else parent[i]
    got = {r.id: (r.root_id, r.depth, r.status) for r in P.thread_root_resolution(spark, tables).collect()}
    assert got == brute_roots(parent)


def brute_pagerank(edges, d=0.85, iters=500):
    w = Counter(edges)
    nodes = sorted({s for s, _ in w} | {t for _, t in w})
    n = len(nodes)
    out = defaultdict(float)
    for (s, _), c in w.items():
        out[s] += c
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dm = sum(r[v] for v in nodes if out[v] == 0)
        nr = {v: (1 - d) / n + d * dm / n for v in nodes}
        for (s, t), c in w.items():
            nr[t] += d * r[s] * c / out[s]
        r = nr
    return r


def test_pagerank_on_built_graph(spark):
    # Made-up edges with a repeat, a self-edge and a dangling node.
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (2, 6)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.rank for r in graph.pagerank(df).collect()}
    exp = brute_pagerank(edges)
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_user_answer_rank_matches_brute_force(spark):
    tables = os.path.join(data_root(), "sf0.01")
    _, edges = duck_rows(tables, P.USER_ANSWER_EDGES_SQL)
    exp = brute_pagerank(edges)
    got = {r.user_id: r.rank for r in P.user_answer_rank(spark, tables).collect()}
    assert got.keys() == exp.keys()
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-8


def test_approx_distinct_users_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    _, exact = duck_rows(tables, P.APPROX_EXACT_DISTINCT_USERS_SQL)
    got = {r.tag: r.est_users for r in P.approx_distinct_users_per_tag(spark, tables).collect()}
    assert got.keys() == {t for t, _ in exact}
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exact)


def test_quantiles_rank_error(spark):
    tables = os.path.join(data_root(), "sf0.01")
    p = pd.read_parquet(os.path.join(tables, "posts.parquet"), columns=["postTypeId", "score"]).dropna()
    got = {r.postTypeId: r for r in P.approx_score_quantiles(spark, tables).collect()}
    for t, g in p.groupby("postTypeId"):
        s = g.score.to_numpy()
        n = len(s)
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            assert v in set(s)
            assert (s <= v).sum() >= (q - 0.01) * n and (s >= v).sum() >= (1 - q - 0.01) * n


def test_heavy_hitters_and_sample(spark):
    tables = os.path.join(data_root(), "sf0.01")
    p = pd.read_parquet(os.path.join(tables, "posts.parquet"))
    tags = p.tag.dropna()
    n = len(tags)
    freq = Counter(tags)
    got = {r.tag: r.est_frequency for r in P.approx_top_tags(spark, tables).collect()}
    assert {t for t, c in freq.items() if c > 0.01 * n} <= got.keys()
    assert all(freq[t] >= 0.005 * n and abs(got[t] - freq[t]) <= 0.001 * n for t in got)
    sample = P.sample_posts_by_type(spark, tables)
    again = P.sample_posts_by_type(spark, tables)
    rows = Counter(tuple(r) for r in sample.collect())
    assert rows == Counter(tuple(r) for r in again.collect())
    by_type = Counter(r[1] for r in rows.elements())
    for t, cnt in Counter(p.postTypeId.map(lambda v: None if pd.isna(v) else int(v))).items():
        assert abs(by_type.get(t, 0) - cnt * 0.01) <= 4 * math.sqrt(cnt * 0.01) + 2


def test_pagerank_leaves_its_edges_in_place(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranks = graph.pagerank(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long"))
        ranks.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    # kept in memory by source, with as many partitions as the ranks
    assert re.search(r"hashpartitioning\(src#\d+L?, 8\), REPARTITION_BY_NUM", plan)
    assert all(abs(r.rank - 1 / 3) < 1e-9 for r in ranks.collect())
