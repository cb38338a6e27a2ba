"""Physical plan checks: bounded top-k, single scans, pushdown, pruning,
partial window limits and no Python evaluation in SQL-only jobs."""

import os
import re

import pytest

from lodestar.plans import feeds, posts, text, users
from tests.conftest import data_root


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", [posts.popular_tags, posts.top_scores, posts.top_scores_tagged, users.preview_rows])
def test_top_k_is_take_ordered(spark, tables, capsys, job):
    p = plan(job(spark, tables), capsys)
    assert "TakeOrderedAndProject" in p
    assert "Sort " not in p.split("TakeOrderedAndProject")[0]


def test_keyword_counts_scan_once(spark, tables, capsys):
    p = plan(text.count_keyword_lines(spark, tables), capsys)
    assert len(re.findall(r"Scan parquet", p)) == 2  # the tree line and the node detail of one scan
    assert "ReadSchema: struct<content:string>" in p


def test_filter_and_projection_reach_the_scan(spark, tables, capsys):
    p = plan(users.filter_at_least(spark, tables), capsys)
    assert "GreaterThanOrEqual(age,25)" in p
    p = plan(posts.popular_tags(spark, tables), capsys)
    assert "ReadSchema: struct<tag:string>" in p and "IsNotNull(tag)" in p
    p = plan(feeds.cve_severity_by_year(spark, tables), capsys)
    assert "ReadSchema: struct<feed_year:int,body:string>" in p


def test_top_k_per_tag_limits_before_the_shuffle(spark, tables, capsys):
    p = plan(posts.top_posts_per_tag(spark, tables), capsys)
    assert p.count("WindowGroupLimit") >= 4


def test_feed_bodies_are_parsed_once(spark, tables, capsys):
    p = plan(feeds.cve_flatten(spark, tables), capsys)
    tree = p.split("\n\n")[0]
    assert tree.count("Generate") == 2
    details = p.split("(1) Scan parquet", 1)[1]
    # other forms of from_json only read documents that this one can't
    assert details.count("from_json(ArrayType(StructType(StructField(CVE_Items,ArrayType(StructType(") == 1


@pytest.mark.parametrize(
    "job",
    [posts.question_answer_stats, posts.user_activity, users.city_counts_normalized, text.word_frequencies,
     feeds.cve_flatten, feeds.cve_latest_by_id],
)
def test_no_python_evaluation(spark, tables, capsys, job):
    p = plan(job(spark, tables), capsys)
    assert "EvalPython" not in p and "PythonUDF" not in p
