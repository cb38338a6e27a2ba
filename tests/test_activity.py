"""Backlogs, totals, circles, funnels and rolling authors against DuckDB or exact counts."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest

from lodestar.plans import authors, events, feeds, posts, threads
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.feeds_brute import items

CASES = [
    (threads.question_backlog_peak, threads.QUESTION_BACKLOG_PEAK_SQL),
    (posts.posts_summary_cube, posts.POSTS_SUMMARY_CUBE_SQL),
    (authors.user_answer_circles, authors.USER_ANSWER_CIRCLES_SQL),
    (events.purchase_funnel, events.PURCHASE_FUNNEL_SQL),
]
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
POSTS = "id BIGINT, postTypeId INT, parentId BIGINT, tag STRING, ownerUserId BIGINT, creationDate TIMESTAMP"


@SCALES
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, tables), tables, sql)


@SCALES
def test_rolling_authors_are_near_the_exact_number(spark, scale):
    tables = os.path.join(data_root(), scale)
    df = pd.read_parquet(f"{tables}/posts.parquet").dropna(subset=["ownerUserId"])
    by_day = defaultdict(set)
    for day, user in zip(df.creationDate.dt.tz_convert("UTC").dt.date, df.ownerUserId):
        by_day[day].add(user)
    got = {r.day: r.est_authors for r in authors.active_authors_rolling(spark, tables).collect()}
    assert got.keys() == by_day.keys()
    for day, estimate in got.items():
        exact = len(set().union(*(by_day.get(day - dt.timedelta(days=i), set()) for i in range(30))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_daily_summaries_are_added_to(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day, 23, 59)
    frame = lambda rows: spark.createDataFrame([(i, 1, None, "t", user, at(day)) for i, (user, day) in enumerate(rows)], POSTS)
    store = str(tmp_path / "days")
    authors.add_daily_authors(frame([(1, 1), (2, 1), (2, 2), (None, 3)]), store)
    old = {p: p.read_bytes() for p in (tmp_path / "days").glob("*.parquet")}
    authors.add_daily_authors(frame([(2, 2), (3, 2), (4, 9)]), store)
    assert all(p.read_bytes() == content for p, content in old.items())
    count = lambda first, last: round(authors.authors_between(spark, store, f"2024-01-{first:02}", f"2024-01-{last:02}").first()[0])
    assert [count(1, 1), count(2, 2), count(1, 2), count(1, 31), count(5, 6)] == [2, 2, 3, 4, 0]
    assert [(r.day.day, round(r.est_authors)) for r in authors.rolling_authors(spark, store, 8).orderBy("day").collect()] == [(1, 2), (2, 3), (9, 3)]


@SCALES
def test_scores_at_month_end(spark, scale):
    tables = os.path.join(data_root(), scale)
    frame = pd.read_parquet(f"{tables}/cve_feed_downloads.parquet")
    month_of = lambda t: (t.year, t.month)
    history = defaultdict(dict)
    for it in items(frame):
        if it["ID"] is not None:
            history[it["ID"]][it["fetchedAt"], it["file_id"]] = it["baseScore"]
    valid = feeds.fd.parsed_files(spark.read.parquet(f"{tables}/cve_feed_downloads.parquet")).where("valid").select("file_id").collect()
    last = frame[frame.file_id.isin([r.file_id for r in valid])].fetchedAt.max()
    months = [(y, m) for y in range(2000, last.year + 1) for m in range(1, 13) if (y, m) <= month_of(last)]
    want = set()
    for name, files in history.items():
        for month in months:
            known = [k for k in files if month_of(k[0]) <= month]
            if known:
                want.add((name, dt.date(*month, 1), max(known)[1], files[max(known)]))
    got = [tuple(r) for r in feeds.cve_scores_at_month_end(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_circles_around_a_user_everybody_answers(spark, tmp_path):
    # user 0 asks 40 questions that 1 to 40 answer; 1 and 2, and 2 and 3, also answer each other
    rows = [(i, 1, None, None, 0, None) for i in range(1, 41)] + [(100 + i, 2, i, None, i, None) for i in range(1, 41)]
    rows += [(200, 1, None, None, 1, None), (201, 2, 200, None, 2, None), (202, 1, None, None, 3, None), (203, 2, 202, None, 2, None), (204, 2, 202, None, 3, None)]
    spark.createDataFrame(rows, POSTS).write.parquet(str(tmp_path / "posts.parquet"))
    got = {r.user_id: (r.n_links, r.n_triangles, r.closeness) for r in authors.user_answer_circles(spark, str(tmp_path)).collect()}
    assert got == {0: (40, 2, 2 / 780), 1: (2, 1, 1.0), 2: (3, 2, 2 / 3), 3: (2, 1, 1.0)}
