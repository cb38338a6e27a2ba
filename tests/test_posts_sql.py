"""Posts jobs against DuckDB reference SQL over the same tables."""

import pytest

from lodestar.plans import posts as P
from tests.compare import assert_same_rows

CASES = [
    (P.popular_tags, P.POPULAR_TAGS_SQL, True),
    (P.top_scores, P.TOP_SCORES_SQL, True),
    (P.top_scores_tagged, P.TOP_SCORES_TAGGED_SQL, True),
    (P.filter_not_null, P.FILTER_NOT_NULL_SQL, False),
    (P.count_rows, P.COUNT_ROWS_SQL, False),
    (P.top_posts_per_tag, P.TOP_POSTS_PER_TAG_SQL, False),
    (P.top_answer_per_question, P.TOP_ANSWER_PER_QUESTION_SQL, False),
    (P.question_answer_stats, P.QUESTION_ANSWER_STATS_SQL, False),
    (P.accepted_answer_check, P.ACCEPTED_ANSWER_CHECK_SQL, False),
    (P.orphan_answers, P.ORPHAN_ANSWERS_SQL, False),
    (P.unanswered_questions_by_tag, P.UNANSWERED_QUESTIONS_BY_TAG_SQL, False),
    (P.user_activity, P.USER_ACTIVITY_SQL, False),
    (P.top_users_by_score, P.TOP_USERS_BY_SCORE_SQL, True),
    (P.tag_monthly_counts, P.TAG_MONTHLY_COUNTS_SQL, False),
    (P.answer_latency_by_tag, P.ANSWER_LATENCY_BY_TAG_SQL, False),
    (P.score_histogram, P.SCORE_HISTOGRAM_SQL, False),
    (P.posts_dedup, P.POSTS_DEDUP_SQL, False),
    (P.author_tag_profile, P.AUTHOR_TAG_PROFILE_SQL, False),
    (P.question_resolution_time, P.QUESTION_RESOLUTION_TIME_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_growth_by_year(spark, scale):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), scale)
    assert_same_rows(P.tag_growth_by_year(spark, tables), tables, P.TAG_GROWTH_BY_YEAR_SQL)


def test_answer_latency_quantiles_rank_error(spark):
    import os
    from collections import defaultdict

    from tests.compare import duck_rows
    from tests.conftest import data_root

    tables = os.path.join(data_root(), "sf0.01")
    _, rows = duck_rows(tables, P.ANSWER_LATENCY_HOURS_SQL)
    by_tag = defaultdict(list)
    for tag, hours in rows:
        by_tag[tag].append(hours)
    got = {r.tag: r for r in P.answer_latency_quantiles(spark, tables).collect()}
    assert got.keys() == by_tag.keys()
    for tag, values in by_tag.items():
        n = len(values)
        for q, v in ((0.5, got[tag].p50_hours), (0.9, got[tag].p90_hours), (0.99, got[tag].p99_hours)):
            assert any(abs(v - x) < 1e-6 for x in values)
            assert sum(x <= v + 1e-9 for x in values) >= (q - 0.01) * n
            assert sum(x >= v - 1e-9 for x in values) >= (1 - q - 0.01) * n
