"""Jobs on question threads and authors against DuckDB reference SQL, and the written documents."""

import datetime as dt
import json
import os

import pytest

from lodestar.plans import threads as T
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (T.question_thread_export, T.QUESTION_THREAD_EXPORT_SQL),
    (T.question_routing, T.QUESTION_ROUTING_SQL),
    (T.author_retention, T.AUTHOR_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, tables), tables, sql)


def test_documents_nest_answers_in_reading_order(spark, tmp_path):
    at = dt.datetime(2020, 1, 2, 3, 4, 5, 678)
    columns = "id LONG, postTypeId INT, parentId LONG, title STRING, tag STRING, score INT, acceptedAnswer STRING, ownerUserId LONG, creationDate TIMESTAMP, loadedAt TIMESTAMP"
    rows = [
        (1, 1, None, "How?", "x", 3, "12", 5, at, at), (1, 1, None, None, "x", 4, None, 5, at, at),
        (10, 2, 1, None, None, None, None, 6, at, at), (11, 2, 1, None, None, 9, None, None, at, at),
        (12, 2, 1, None, None, -1, None, 7, at, at), (2, 1, None, "Why?", None, None, "12", None, at, at),
    ]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/posts.parquet")
    got = {r.question_id: r for r in T.question_thread_export(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert (got[1].answer_ids, got[1].accepted_id, got[1].score) == ([12, 11, 10], 12, 4)
    assert (got[2].answer_ids, got[2].accepted_id) == ([], None)
    documents = [json.loads(line) for f in (tmp_path / "out").glob("*.json") for line in f.read_text().splitlines()]
    first = next(d for d in documents if d["question_id"] == 1)["answers"][0]
    assert first == {"id": 12, "score": -1, "author": 7, "created": "2020-01-02T03:04:05.000678Z"}
