"""Jobs over ``posts`` that follow questions, their answers and their authors.

Rows that share an id are one post here: each column takes its greatest
non-NULL value, so reruns and repeated loads give the same post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import UNICODE_SPACE, digits_only, tag_key, utc_month
from lodestar.operators import relational as rel
from lodestar.plans.posts import ANSWER, QUESTION, posts
from lodestar.sources import reports
from lodestar.sources.json_lines import read_json
from lodestar.sources.sinks import write_json
from lodestar.workspace import run_folder

THREAD_SCHEMA = """
question_id BIGINT, title STRING, tag STRING, score INT, accepted_id BIGINT,
answers ARRAY<STRUCT<id: BIGINT, score: INT, author: BIGINT, created: TIMESTAMP>>
"""


def merged_posts(p: DataFrame, *columns: str) -> DataFrame:
    """One row per id with ``columns``, each the greatest non-NULL value of the id's rows."""
    return p.groupBy("id").agg(*[F.max(c).alias(c) for c in columns])


def question_threads(p: DataFrame) -> DataFrame:
    """One document per question with its answers nested: the accepted one
    first, then by score (NULL last) and id.

    A question and its answers meet under the question's id in one shuffle. A
    document is one row, so all answers of its question pass through one task;
    only their ids, scores, authors and times do, never texts."""
    merged = merged_posts(p, "postTypeId", "parentId", "title", "tag", "score", "acceptedAnswer", "ownerUserId", "creationDate")
    is_question, is_answer = F.col("postTypeId") == QUESTION, F.col("postTypeId") == ANSWER
    thread = F.when(is_question, F.col("id")).when(is_answer, F.col("parentId")).alias("question_id")
    question = F.struct("title", "tag", "score", "acceptedAnswer")
    answer = F.struct("id", "score", F.col("ownerUserId").alias("author"), F.col("creationDate").alias("created"))
    threads = (
        merged.select(thread, F.when(is_question, question).alias("q"), F.when(is_answer, answer).alias("a"))
        .where("question_id IS NOT NULL")
        .groupBy("question_id")
        .agg(F.max("q").alias("q"), F.collect_list("a").alias("answers"))
        .where("q IS NOT NULL")
    )
    named = F.when(digits_only("q.acceptedAnswer"), F.col("q.acceptedAnswer").try_cast("bigint"))
    accepted = F.when(F.array_contains("answers.id", F.col("named")), F.col("named"))

    def placed(a):
        return F.struct(
            (~a["id"].eqNullSafe(F.col("accepted_id"))).alias("later"), a["score"].isNull().alias("unscored"),
            (-a["score"].cast("bigint")).alias("down"), a["id"].alias("id"), a.alias("answer"),
        )

    in_order = F.transform(F.array_sort(F.transform("answers", placed)), lambda s: s["answer"])
    return threads.withColumn("named", named).withColumn("accepted_id", accepted).select(
        "question_id", "q.title", "q.tag", "q.score", "accepted_id", in_order.alias("answers")
    )


def question_thread_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write every question with its answers as one JSON document, for search
    or publishing; returns the documents as written, answers by id."""
    target = out or f"{run_folder(spark, 'question_thread_export')}/threads"
    write_json(question_threads(posts(spark, tables)), target)
    written = read_json(spark, target, schema=THREAD_SCHEMA)
    return written.select("question_id", "title", "tag", "score", "accepted_id", F.col("answers.id").alias("answer_ids"))


def question_routing(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """For every unanswered question, the ``k`` users with the greatest total
    answer score on its topic (its tag, trimmed and lower-cased), its author left out.

    Each topic keeps its best ``k + 1`` users in one row, which is enough when
    one of them asked. A popular topic therefore costs its questions one
    joined row each."""
    merged = merged_posts(posts(spark, tables), "postTypeId", "parentId", "tag", "score", "ownerUserId")
    topic = F.lower(F.regexp_replace("tag", rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", ""))
    questions = merged.where(F.col("postTypeId") == QUESTION).select(
        F.col("id").alias("question_id"), F.col("ownerUserId").alias("asker"), topic.alias("topic")
    ).where("topic <> ''")
    answers = merged.where(F.col("postTypeId") == ANSWER).select(
        F.col("parentId").alias("question_id"), F.col("id").alias("answer_id"), "score", F.col("ownerUserId").alias("user_id")
    )
    folder = run_folder(spark, "question_routing")
    pairs = spark.read.parquet(reports.write_table(questions.join(answers, "question_id", "left"), folder, "answers_by_topic"))
    standing = pairs.where("user_id IS NOT NULL").groupBy("topic", "user_id").agg(
        F.sum(F.coalesce("score", F.lit(0))).alias("standing")
    )
    best = rel.top_k_per_group(standing, ["topic"], [F.desc("standing"), F.asc("user_id")], k + 1)
    best = best.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "user_id", "standing"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: ~b["user_id"].eqNullSafe(F.col("asker"))), 1, k)
    return (
        pairs.where("answer_id IS NULL").join(best, "topic")
        .select("question_id", F.posexplode(others).alias("at", "b"))
        .select("question_id", (F.col("at") + 1).alias("rank"), "b.user_id", "b.standing")
    )


def author_retention(spark: SparkSession, tables: str) -> DataFrame:
    """By month of an author's first post, how many authors post in each later month.

    An author is one row with the set of months posted in, so that one shuffle
    by author serves both the first month and the later ones."""
    months = posts(spark, tables).where("ownerUserId IS NOT NULL AND creationDate IS NOT NULL").groupBy("ownerUserId").agg(
        F.collect_set(utc_month("creationDate")).alias("months")
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("n_authors"))
    sizes = counted.where("months_later = 0").select("cohort_month", F.col("n_authors").alias("cohort_size"))
    return counted.join(sizes, "cohort_month").select("cohort_month", "months_later", "n_authors", "cohort_size")


def question_backlog_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag, the most questions that waited for a first answer at the same
    time, the first moment with that many, and how many still wait.

    Questions that open and close are steps up and down. Steps are summed per
    day first, so the running count of a day needs only the total before it, and
    a tag with very many questions is spread over its days."""
    merged = merged_posts(posts(spark, tables), "postTypeId", "parentId", "tag", "creationDate")
    asks = F.col("postTypeId") == QUESTION
    question = F.when(asks, F.struct(tag_key("tag").alias("tag"), F.col("creationDate").alias("opened")))
    waits = (
        merged.select(F.when(asks, F.col("id")).when(F.col("postTypeId") == ANSWER, F.col("parentId")).alias("question_id"),
                      question.alias("q"), F.when(~asks, F.col("creationDate")).alias("answered"))
        .where("question_id IS NOT NULL").groupBy("question_id").agg(F.max("q").alias("q"), F.min("answered").alias("closed"))
        .where("q.tag <> ''").select("q.*", "closed")
    )
    waits = spark.read.parquet(reports.write_table(waits, run_folder(spark, "question_backlog"), "waits"))
    steps = waits.where("closed IS NULL OR closed > opened").select("tag", F.inline(F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("step")), F.struct(F.col("closed").alias("at"), F.lit(-1).alias("step"))
    ))).where("at IS NOT NULL").groupBy("tag", "at").agg(F.sum("step").alias("step"))
    day = F.floor(F.unix_micros("at") / F.lit(86_400_000_000)).alias("day")
    before = Window.partitionBy("tag").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("tag", day).agg(F.sum("step").alias("total")).select("tag", "day", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    running = F.sum("step").over(Window.partitionBy("tag", "day").orderBy("at"))
    counted = steps.select("*", day).withColumn("running", running).join(days, ["tag", "day"]).withColumn("open", F.col("before") + F.col("running"))
    peaks = counted.groupBy("tag").agg(F.max(F.struct("open", (-F.unix_micros("at")).alias("early"))).alias("peak"))
    tags = waits.groupBy("tag").agg(F.count_if(F.col("closed").isNull()).alias("still_open"))
    return tags.join(peaks, "tag", "left").select(
        "tag", F.coalesce("peak.open", F.lit(0)).alias("max_open"), F.timestamp_micros(-F.col("peak.early")).alias("reached_at"), "still_open"
    )


# --- reference SQL (DuckDB dialect) over the raw ``posts`` table ---

_MERGED = """
WITH m AS (SELECT id, max(postTypeId) AS kind, max(parentId) AS parent, max(title) AS title, max(tag) AS tag,
  max(score) AS score, max(acceptedAnswer) AS accepted, max(ownerUserId) AS owner FROM posts GROUP BY id)
"""
QUESTION_THREAD_EXPORT_SQL = _MERGED + """
, a AS (SELECT q.id AS qid, a.id AS aid, a.score AS ascore,
    regexp_full_match(q.accepted, '[0-9]+') AND TRY_CAST(q.accepted AS BIGINT) = a.id AS ok
  FROM m q JOIN m a ON a.parent = q.id AND a.kind = 2 WHERE q.kind = 1)
, l AS (SELECT qid, max(aid) FILTER (WHERE ok) AS accepted_id,
    list(aid ORDER BY coalesce(ok, false) DESC, ascore DESC NULLS LAST, aid) AS answer_ids FROM a GROUP BY qid)
SELECT id AS question_id, title, tag, score, accepted_id, coalesce(answer_ids, []) AS answer_ids
FROM m LEFT JOIN l ON qid = id WHERE kind = 1
"""
QUESTION_ROUTING_SQL = _MERGED + r"""
, q AS (SELECT id, owner, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS topic FROM m WHERE kind = 1)
, s AS (SELECT topic, a.owner AS user_id, CAST(sum(coalesce(a.score, 0)) AS BIGINT) AS standing
  FROM q JOIN m a ON a.parent = q.id AND a.kind = 2 WHERE topic <> '' AND a.owner IS NOT NULL GROUP BY ALL)
SELECT q.id AS question_id, CAST(row_number() OVER w AS INT) AS rank, user_id, standing
FROM q JOIN s ON s.topic = q.topic AND user_id IS DISTINCT FROM q.owner
WHERE NOT EXISTS (SELECT 1 FROM m a WHERE a.kind = 2 AND a.parent = q.id)
WINDOW w AS (PARTITION BY q.id ORDER BY standing DESC, user_id)
QUALIFY row_number() OVER w <= 3
"""
AUTHOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT ownerUserId AS u, CAST(date_trunc('month', creationDate) AS DATE) AS m FROM posts WHERE ownerUserId IS NOT NULL)
, c AS (SELECT u, min(m) AS cohort_month FROM a GROUP BY u)
, s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_later, count(*) AS n_authors, cohort_size
FROM a JOIN c USING (u) JOIN s USING (cohort_month) GROUP BY ALL
"""
QUESTION_BACKLOG_PEAK_SQL = r"""
WITH m AS (SELECT id, max(postTypeId) AS kind, max(parentId) AS parent, max(tag) AS tag, max(creationDate) AS made FROM posts GROUP BY id)
, a AS (SELECT parent, min(made) AS closed FROM m WHERE kind = 2 GROUP BY parent)
, q AS (SELECT lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag, made AS opened, closed FROM m LEFT JOIN a ON a.parent = id WHERE kind = 1)
, o AS (SELECT * FROM q WHERE tag <> '' AND (closed IS NULL OR closed > opened))
, s AS (SELECT tag, "at", sum(step) AS step FROM (
    SELECT tag, opened AS "at", 1 AS step FROM o UNION ALL SELECT tag, closed, -1 FROM o WHERE closed IS NOT NULL) GROUP BY ALL)
, r AS (SELECT tag, "at", sum(step) OVER (PARTITION BY tag ORDER BY "at") AS open FROM s)
, p AS (SELECT tag, max(open) AS open, arg_min("at", (-open, "at")) AS "at" FROM r GROUP BY tag)
SELECT tag, CAST(coalesce(any_value(p.open), 0) AS BIGINT) AS max_open, any_value(p."at") AS reached_at,
  count(*) FILTER (WHERE closed IS NULL) AS still_open
FROM q LEFT JOIN p USING (tag) WHERE tag <> '' GROUP BY tag
"""
