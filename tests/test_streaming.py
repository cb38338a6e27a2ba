"""Streaming jobs on small made-up arrivals written by the test."""

import datetime as dt

from lodestar.streaming import answers, jobs, sessions

SCHEMA = jobs.POSTS_SCHEMA


def post(i, created, loaded, tag=None, score=1):
    return (i, 1, None, None, score, tag, None, created, loaded, None)


def t(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_hourly_windows_drop_rows_beyond_lateness(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(spark, src, [post(1, t(0, 1), t(0, 1)), post(2, t(0, 1), t(0, 1))])
    arrive(spark, src, [post(3, t(10), t(10))])
    # Two hours late relative to a one-day bound: kept. Twenty days late: dropped.
    arrive(spark, src, [post(4, t(9, 22), t(10)), post(5, t(-20), t(10))])
    jobs.start_hourly_counts(stream(spark, src), out, ck, lateness="1 day").awaitTermination()
    got = {r.window_start: r.n_posts for r in jobs.read_hourly_counts(spark, out).collect()}
    assert got == {t(0, 1): 2, t(10): 1, t(9, 22): 1}


def test_first_arrival_takes_smallest_load_time_within_a_batch(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(spark, src, [post(1, t(0), t(2), score=5), post(1, t(0), t(1), score=7), post(2, t(0), t(1))])
    jobs.start_first_arrivals(stream(spark, src), out, ck).awaitTermination()
    arrive(spark, src, [post(1, t(0), t(3), score=9), post(3, t(0), t(3))])
    jobs.start_first_arrivals(stream(spark, src), out, ck).awaitTermination()
    got = {r.id: (r.loadedAt, r.score) for r in jobs.read_first_arrivals(spark, out).collect()}
    assert got == {1: (t(1), 7), 2: (t(1), 1), 3: (t(3), 1)}


def test_first_arrivals_keep_no_rows_in_memory_and_can_be_replayed(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for rows in ([post(1, t(0), t(1))], [post(1, t(0), t(2)), post(2, t(0), t(2))]):
        arrive(spark, src, rows)
        query = jobs.start_first_arrivals(stream(spark, src), out, ck)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    # as if stopped after writing the second epoch, before noting it as done
    for name in ("1", ".1.crc"):
        (tmp_path / "ck/commits" / name).unlink()
    jobs.start_first_arrivals(stream(spark, src), out, ck).awaitTermination()
    assert sorted((r.id, r.loadedAt) for r in jobs.read_first_arrivals(spark, out).collect()) == [(1, t(1)), (2, t(2))]


def test_tag_counts_continue_after_restart_and_replay_nothing(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(spark, src, [post(1, t(0), t(0), "a"), post(2, t(0), t(0), "a"), post(3, t(0), t(0), None)])
    jobs.start_tag_counts(stream(spark, src), out, ck).awaitTermination()
    arrive(spark, src, [post(4, t(1), t(1), "b"), post(1, t(0), t(0), "a")])
    jobs.start_tag_counts(stream(spark, src), out, ck).awaitTermination()
    jobs.start_tag_counts(stream(spark, src), out, ck).awaitTermination()
    assert {r.tag: r.n_posts for r in jobs.read_tag_counts(spark, out).collect()} == {"a": 3, "b": 1}


def test_late_posts_once_per_distinct_row(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    late = post(1, t(0), t(3))
    arrive(spark, src, [late, late, post(2, t(0), t(0, 5))])
    arrive(spark, src, [post(3, t(1), t(4))])
    jobs.start_late_posts(stream(spark, src), out, ck).awaitTermination()
    got = sorted((r.id, r.delay_hours) for r in jobs.read_late_posts(spark, out).collect())
    assert got == [(1, 72.0), (3, 72.0)]


def asked(i, day, loaded=None):
    return (i, 1, None, None, 1, None, None, t(day), t(day if loaded is None else loaded), None)


def answer(i, parent, day, loaded=None):
    return (i, 2, None, parent, 1, None, None, t(day), t(day if loaded is None else loaded), None)


def test_answers_pair_whichever_arrives_first(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(spark, src, [answer(10, 1, 3), asked(2, 0), answer(11, 2, 7), answer(12, 2, 8)])
    answers.start_answers_within(stream(spark, src), out, ck).awaitTermination()
    arrive(spark, src, [asked(1, 0, 9), asked(2, 0), answer(13, 1, -1)])
    answers.start_answers_within(stream(spark, src), out, ck).awaitTermination()
    assert sorted((r.question_id, r.answer_id) for r in answers.read_answers_within(spark, out).collect()) == [(1, 10), (2, 11)]


def test_unanswered_questions_are_reported_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(spark, src, [asked(1, 0), asked(2, 0), answer(9, 3, 0)])
    arrive(spark, src, [answer(10, 1, 7), asked(3, 5)])
    answers.start_unanswered(stream(spark, src), out, ck).awaitTermination()
    assert answers.read_unanswered(spark, out).count() == 0
    arrive(spark, src, [asked(2, 0, 8), answer(11, 2, 8), asked(4, 8)])
    arrive(spark, src, [asked(5, 20)])
    answers.start_unanswered(stream(spark, src), out, ck).awaitTermination()
    answers.start_unanswered(stream(spark, src), out, ck).awaitTermination()
    assert sorted((r.question_id, r.due_at) for r in answers.read_unanswered(spark, out).collect()) == [(2, t(7)), (4, t(15))]


def test_a_question_due_just_before_the_latest_arrival_is_reported(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    latest = (9, 3, None, None, 1, None, None, t(7), t(7) + dt.timedelta(microseconds=5), None)
    arrive(spark, src, [asked(1, 0), asked(2, 0), answer(3, 2, 7), latest])
    answers.start_unanswered(stream(spark, src), out, ck).awaitTermination()
    assert [tuple(r) for r in answers.read_unanswered(spark, out).collect()] == [(1, t(0), t(7))]


def test_unanswered_questions_take_one_read_of_the_arrivals(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(spark, src, [asked(1, 0), answer(2, 9, 1), answer(3, None, 1), asked(4, 8)])
    arrive(spark, src, [asked(5, 9), asked(6, 9)])
    query = answers.start_unanswered(stream(spark, src), out, ck)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [4, 2]


def test_answers_count_within_both_bounds_of_the_first_arrival(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # question 1 has answers a moment too early and too late only, 2 and 3 have one on a bound, 4 comes twice
    second = dt.timedelta(seconds=1)
    early, late = answer(11, 1, 0)[:8] + (t(0) - second, None), answer(12, 1, 107)[:8] + (t(107) + second, None)
    arrive(spark, src, [early, late, asked(1, 100), asked(2, 100), answer(13, 2, 0), asked(3, 100), answer(14, 3, 107), answer(14, 3, 107)])
    # an answer without a question and a post without a type only move the time on
    arrive(spark, src, [asked(4, 108), asked(4, 120), answer(15, 4, 116), answer(16, None, 121), (17, None, None, 1, 1, None, None, t(130), t(130), None)])
    answers.start_unanswered(stream(spark, src), out, ck).awaitTermination()
    assert sorted(tuple(r) for r in answers.read_unanswered(spark, out).collect()) == [(1, t(100), t(107)), (4, t(108), t(115))]


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT"
    minute = lambda m: dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=m)

    def visit(rows):
        spark.createDataFrame([(i, m if m is None else minute(m), u) for i, m, u in rows], schema).write.mode("append").parquet(src)
        sessions.start_sessions(spark.readStream.schema(schema).parquet(src), out, ck).awaitTermination()
        return sorted((r.user_id, r.session_start, r.session_end, r.n_events) for r in sessions.read_sessions(spark, out).collect())

    first = visit([(1, 0, 7), (2, 60, 7), (2, 60, 7), (3, 0, 8), (4, None, 8), (5, 1, None)])
    assert first == [(7, minute(0), minute(0), 1), (7, minute(60), minute(60), 1), (8, minute(0), minute(0), 1)]
    assert visit([(6, 30, 7), (7, 31, 8)]) == [(7, minute(0), minute(60), 3), (8, minute(0), minute(0), 1), (8, minute(31), minute(31), 1)]
