"""Jobs over the Q&A ``posts`` table.

Questions have postTypeId 1 and answers postTypeId 2; an answer's parentId is
its question's id. The table is raw: some rows repeat exactly, ids may repeat
with differing rows, and references may point nowhere. Each job states how it
treats repeats.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import digits_only, hours_between, score_bucket, utc_month
from lodestar.operators import graph, sketches
from lodestar.operators import relational as rel
from lodestar.sources.tables import POSTS, USERS, read_table
from lodestar.workspace import run_folder

QUESTION = 1
ANSWER = 2

POSTS_COLUMNS = [
    "id", "postTypeId", "acceptedAnswer", "parentId", "score", "tag",
    "ownerUserId", "creationDate", "loadedAt", "title",
]


def score_order() -> list:
    """Score descending with NULL scores after all others, ties by id ascending."""
    return [F.col("score").desc_nulls_last(), F.col("id").asc_nulls_last()]


def posts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, POSTS)


def distinct_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts with rows repeated in all columns removed."""
    return posts(spark, tables).distinct()


# --- rankings -----------------------------------------------------------------


def top_scores(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """id and score of the k highest-scored posts of any type, repeats included."""
    return rel.top_k(posts(spark, tables).select("id", "score"), score_order(), k)


def top_scores_tagged(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """id, score and tag of the k highest-scored tagged posts, one global list."""
    tagged = filter_not_null(spark, tables)
    return rel.top_k(tagged, score_order(), k)


def filter_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """id, score and tag of every post whose tag is not NULL (the empty tag
    included), repeats kept."""
    return posts(spark, tables).where(F.col("tag").isNotNull()).select("id", "score", "tag")


def popular_tags(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k most frequent non-NULL tags as stored, with their row counts."""
    return rel.most_frequent(posts(spark, tables).select("tag"), "tag", k, alias="frequency")


def count_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Number of posts rows, repeated rows and rows with NULLs included."""
    return rel.count_rows(posts(spark, tables))


def top_posts_per_tag(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """For every tag its k highest-scored distinct posts: tag, rank, id, score."""
    tagged = distinct_posts(spark, tables).where(F.col("tag").isNotNull())
    ranked = rel.top_k_per_group(tagged.select("tag", "id", "score"), ["tag"], score_order(), k)
    return ranked.select("tag", "rank", "id", "score")


def top_answer_per_question(spark: SparkSession, tables: str) -> DataFrame:
    """Per parentId of answers: the answer with the greatest score (NULL
    lowest), ties by smallest id. A running max per key, no window."""
    answers = posts(spark, tables).where((F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull())
    best = F.max(
        F.struct(F.col("score").isNotNull().alias("has"), F.col("score"), (-F.col("id")).alias("neg_id"), F.col("id"))
    )
    return answers.groupBy("parentId").agg(best.alias("b")).select(
        F.col("parentId").alias("question_id"), F.col("b.id").alias("answer_id"), F.col("b.score").alias("score")
    )


# --- reference integrity --------------------------------------------------------


def _answer_pairs(p: DataFrame) -> DataFrame:
    """Distinct (answer id, parentId) pairs."""
    return p.where((F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull()).select(
        F.col("id").alias("answer_id"), F.col("parentId").alias("question_id")
    ).distinct()


def question_answer_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per question: number of distinct answers, best answer score and
    whether its accepted-answer reference names one of those answers.

    One scan. A post gives a row under its question for each thing it says: a
    question that it exists and which answer it accepts, an answer its score.
    These are combined per (question, answer), then per question."""
    named = F.when(digits_only("acceptedAnswer"), F.col("acceptedAnswer").try_cast("bigint"))
    facts = posts(spark, tables).select(
        F.when(F.col("postTypeId") == QUESTION, F.col("id")).when(F.col("postTypeId") == ANSWER, F.col("parentId")).alias("question_id"),
        F.when(F.col("postTypeId") == QUESTION, named).otherwise(F.col("id")).alias("answer_id"),
        (F.col("postTypeId") == QUESTION).alias("asks"),
        F.when(F.col("postTypeId") == ANSWER, F.col("score")).alias("score"),
    ).where("question_id IS NOT NULL")
    pairs = facts.groupBy("question_id", "answer_id").agg(
        F.max("asks").alias("asks"), F.max(~F.col("asks")).alias("answers"), F.max("score").alias("score")
    )
    return (
        pairs.groupBy("question_id")
        .agg(
            F.max("asks").alias("is_question"),
            F.count_if("answers").alias("n_answers"),
            F.max("score").alias("max_answer_score"),
            F.max(F.col("asks") & F.col("answers")).alias("accepted_valid"),
        )
        .where("is_question")
        .drop("is_question")
    )


def _post_kinds(p: DataFrame) -> DataFrame:
    """Per post id: whether some row of it is a question / an answer."""
    return p.groupBy("id").agg(
        F.max(F.coalesce(F.col("postTypeId") == QUESTION, F.lit(False))).alias("any_question"),
        F.max(F.coalesce(F.col("postTypeId") == ANSWER, F.lit(False))).alias("any_answer"),
    )


def accepted_answer_check(spark: SparkSession, tables: str) -> DataFrame:
    """Questions whose accepted-answer reference is not a number, names no
    post, names a post that is not an answer, or an answer to another question.

    Non-numeric references are classified without a join, so a common bad
    value (an empty string, 'n/a') never becomes a hot join key."""
    p = posts(spark, tables)
    refs = p.where((F.col("postTypeId") == QUESTION) & F.col("acceptedAnswer").isNotNull()).select(
        F.col("id").alias("question_id"), "acceptedAnswer"
    ).distinct()
    not_number = refs.where(~digits_only("acceptedAnswer")).withColumn("problem", F.lit("not_a_number"))
    numeric = refs.where(digits_only("acceptedAnswer")).withColumn(
        "answer_id", F.col("acceptedAnswer").try_cast("bigint")
    )
    kinds = _post_kinds(p).withColumnRenamed("id", "answer_id")
    pairs = _answer_pairs(p).withColumn("pair_ok", F.lit(True))
    checked = numeric.join(kinds, "answer_id", "left").join(pairs, ["question_id", "answer_id"], "left")
    problem = (
        F.when(F.col("any_answer").isNull(), "no_such_post")
        .when(~F.col("any_answer"), "not_an_answer")
        .when(F.col("pair_ok").isNull(), "other_question")
    )
    numeric_bad = checked.withColumn("problem", problem).where(F.col("problem").isNotNull())
    cols = ["question_id", "acceptedAnswer", "problem"]
    return not_number.select(*cols).unionByName(numeric_bad.select(*cols))


def orphan_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Answers whose parent reference is NULL, names no post, or names no question."""
    p = posts(spark, tables)
    pairs = p.where(F.col("postTypeId") == ANSWER).select(F.col("id").alias("answer_id"), "parentId").distinct()
    no_parent = pairs.where(F.col("parentId").isNull()).withColumn("problem", F.lit("no_parent"))
    kinds = _post_kinds(p).select(F.col("id").alias("parentId"), "any_question")
    linked = pairs.where(F.col("parentId").isNotNull()).join(kinds, "parentId", "left")
    problem = F.when(F.col("any_question").isNull(), "missing_parent").when(
        ~F.col("any_question"), "parent_not_question"
    )
    bad = linked.withColumn("problem", problem).where(F.col("problem").isNotNull())
    cols = ["answer_id", "parentId", "problem"]
    return no_parent.select(*cols).unionByName(bad.select(*cols))


def unanswered_questions_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag (as stored, NULL its own group): distinct questions and those
    with no answer at all."""
    p = posts(spark, tables)
    questions = p.where(F.col("postTypeId") == QUESTION).select("id", "tag").distinct()
    answered = p.where((F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull()).select(
        F.col("parentId").alias("id")
    ).distinct().withColumn("answered", F.lit(True))
    flagged = questions.join(answered, "id", "left")
    # (id, tag) pairs are distinct, so plain counts per tag count distinct ids.
    return flagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count_if(F.col("answered").isNull()).alias("n_unanswered"),
    )


# --- authors --------------------------------------------------------------------


def _author_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per ownerUserId over distinct rows: questions, answers, distinct posts
    and total score (NULL scores ignored, 0 when none)."""
    d = posts(spark, tables).where(F.col("ownerUserId").isNotNull()).distinct()
    # Two hash aggregates instead of three distinct counts: first per
    # (author, post id), then per author.
    per_post = d.groupBy("ownerUserId", "id").agg(
        F.max(F.coalesce(F.col("postTypeId") == QUESTION, F.lit(False))).alias("q"),
        F.max(F.coalesce(F.col("postTypeId") == ANSWER, F.lit(False))).alias("a"),
        F.sum("score").alias("s"),
    )
    return per_post.groupBy("ownerUserId").agg(
        F.count_if("q").alias("n_questions"),
        F.count_if("a").alias("n_answers"),
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_score"),
    )


def user_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: questions asked, answers given, total score, and the
    author's name (smallest non-NULL name of that user id)."""
    names = read_table(spark, tables, USERS).groupBy("id").agg(F.min("name").alias("name"))
    totals = _author_totals(spark, tables)
    joined = totals.join(names, totals["ownerUserId"] == names["id"], "left")
    return joined.select("ownerUserId", "name", "n_questions", "n_answers", "total_score")


def top_users_by_score(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k authors with the greatest total score, ties by ownerUserId."""
    totals = _author_totals(spark, tables)
    order = [F.desc("total_score"), F.asc("ownerUserId")]
    return rel.ranked_top_k(totals, order, k).select("rank", "ownerUserId", "total_score", "n_posts")


# --- time -----------------------------------------------------------------------


def tag_monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct questions per tag and UTC calendar month of creation."""
    q = posts(spark, tables).where((F.col("postTypeId") == QUESTION) & F.col("tag").isNotNull())
    return q.groupBy("tag", utc_month("creationDate").alias("month")).agg(
        F.count_distinct("id").alias("n_questions")
    )


def answer_latency_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag: answered questions and the median hours from question
    creation to its first answer (mean of the two middle values for an even
    count)."""
    p = posts(spark, tables)
    questions = p.where(F.col("postTypeId") == QUESTION).select("id", "tag", "creationDate").distinct()
    first_answer = p.where((F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull()).groupBy(
        F.col("parentId").alias("id")
    ).agg(F.min("creationDate").alias("first_answer"))
    timed = questions.join(first_answer, "id").select(
        "tag", hours_between("first_answer", "creationDate").alias("hours")
    )
    return exact_median_by(timed, "tag", "hours", count_alias="n_answered", median_alias="median_hours")


def exact_median_by(df: DataFrame, key: str, value: str, count_alias: str, median_alias: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` without holding a group in one task.

    Rows are range-partitioned by (key, value), so a hot key is spread over
    many tasks, and written once as a table with their partition number (the
    positions below must all come from that one placement). A row's position
    in its key is its number within (partition, key) plus the rows of that
    key in earlier partitions, a small table with one row per partition and
    key. Only the one or two middle rows per key are then kept and averaged
    (for an even count, the mean of the two middle values)."""
    spark = df.sparkSession
    path = f"{run_folder(spark, 'exact_median')}/placed"
    placed_rows = df.select(key, value).repartitionByRange(F.col(key).asc_nulls_first(), F.col(value))
    placed_rows.withColumn("_part", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    placed = spark.read.parquet(path)
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(value)))
    part_counts = placed.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_counts.select(
        "_part",
        key,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(key)).alias(count_alias),
    )
    ranked = rel.join_null_safe(local, offsets, ["_part", key]).withColumn("_pos", F.col("_local") + F.col("_offset"))
    lo = F.floor((F.col(count_alias) + 1) / 2)
    hi = F.floor(F.col(count_alias) / 2) + 1
    middle = ranked.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.groupBy(key, count_alias).agg(F.avg(value).alias(median_alias))


def score_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct posts per postTypeId (NULL its own group) and score range."""
    d = distinct_posts(spark, tables)
    return rel.count_by(d.select("postTypeId", score_bucket("score").alias("bucket")), ["postTypeId", "bucket"], "n_posts")


# --- clean table ----------------------------------------------------------------


def dedup_latest(p: DataFrame) -> DataFrame:
    """One row per id: the row with the greatest loadedAt, then greatest
    score (NULL lowest), then greatest title (NULL lowest); remaining columns
    break any further tie so reruns pick the same row."""
    order = [F.col(c) for c in ["loadedAt", "score", "title", "postTypeId", "acceptedAnswer", "parentId", "tag",
                                "ownerUserId", "creationDate"]]
    return rel.latest_per_key(p, ["id"], order, POSTS_COLUMNS).select(*POSTS_COLUMNS)


def posts_dedup(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated posts table (one row per id, latest load) as
    Parquet and return it as read back from storage."""
    target = out or f"{run_folder(spark, 'posts_dedup')}/posts"
    dedup_latest(posts(spark, tables)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- threads, answer graph, sketches ----------------------------------------------


def thread_root_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """From every distinct post id, follow parent links (the smallest
    non-NULL parentId among its rows) to the root of its thread: id, root_id,
    depth and status ('root', 'ok', 'broken', 'cycle')."""
    links = posts(spark, tables).groupBy("id").agg(F.min("parentId").alias("parent"))
    return graph.resolve_roots(links, "id", "parent")


def answer_edges(spark: SparkSession, tables: str) -> DataFrame:
    """asker -> answerer edges, one per distinct answer row whose parent is a
    question; both ends have an owner. Self-edges and repeats count."""
    d = distinct_posts(spark, tables)
    askers = d.where((F.col("postTypeId") == QUESTION) & F.col("ownerUserId").isNotNull()).select(
        F.col("id").alias("parentId"), F.col("ownerUserId").alias("src")
    ).distinct()
    answers = d.where((F.col("postTypeId") == ANSWER) & F.col("ownerUserId").isNotNull()).select(
        "parentId", F.col("ownerUserId").alias("dst")
    )
    return answers.join(askers, "parentId").select("src", "dst")


def user_answer_rank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank (damping 0.85) of users over asker -> answerer edges:
    user_id, rank."""
    ranks = graph.pagerank(answer_edges(spark, tables), "src", "dst", damping=0.85)
    return ranks.select(F.col("node").alias("user_id"), "rank")


def approx_distinct_users_per_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag, an estimate of distinct posting users (HyperLogLog++, 1%
    relative standard deviation)."""
    p = posts(spark, tables).where(F.col("tag").isNotNull() & F.col("ownerUserId").isNotNull())
    return sketches.approx_distinct_by(p, ["tag"], "ownerUserId", rsd=0.01, alias="est_users")


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per post type, approximate 50th, 90th and 99th percentile scores
    (rank error at most 1/10000 of the group)."""
    p = posts(spark, tables).where(F.col("score").isNotNull() & F.col("postTypeId").isNotNull())
    return sketches.approx_quantiles_by(p, ["postTypeId"], "score", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_tags(spark: SparkSession, tables: str, support: float = 0.01) -> DataFrame:
    """Tags above ``support`` of all tagged rows, with their frequencies."""
    return sketches.heavy_hitters(posts(spark, tables), "tag", support)


def sample_posts_by_type(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each posts row kept with probability
    ``fraction`` within every post type, all columns unchanged."""
    return sketches.bernoulli_sample(posts(spark, tables), fraction, seed)


# --- trends -------------------------------------------------------------------


def tag_growth_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct questions per normalized tag (trimmed, lower-cased, empty
    left out) and UTC creation year, with the change from the tag's previous
    year that has questions (NULL for its first year). The window runs per
    tag over at most one row per year."""
    q = posts(spark, tables).where((F.col("postTypeId") == QUESTION) & F.col("tag").isNotNull())
    norm = F.lower(F.trim(F.col("tag")))
    year = F.year(utc_month("creationDate"))
    per_year = (
        q.select(norm.alias("tag"), year.alias("year"), "id")
        .where(F.col("tag") != "")
        .groupBy("tag", "year")
        .agg(F.count_distinct("id").alias("n_questions"))
    )
    w = Window.partitionBy("tag").orderBy("year")
    return per_year.select(
        "tag", "year", "n_questions", (F.col("n_questions") - F.lag("n_questions").over(w)).alias("change")
    )


def answer_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag (NULL its own group), approximate 50th, 90th and 99th
    percentile of hours from a question's creation to its first answer, from
    mergeable quantile summaries (rank error at most 1/10000 of the tag's
    answered questions); a fixed-size buffer per tag and task, whatever the
    tag's size."""
    p = posts(spark, tables)
    questions = p.where(F.col("postTypeId") == QUESTION).select("id", "tag", "creationDate").distinct()
    first_answer = p.where((F.col("postTypeId") == ANSWER) & F.col("parentId").isNotNull()).groupBy(
        F.col("parentId").alias("id")
    ).agg(F.min("creationDate").alias("first_answer"))
    timed = questions.join(first_answer, "id").select("tag", hours_between("first_answer", "creationDate").alias("hours"))
    return sketches.approx_quantiles_by(timed, ["tag"], "hours", [0.5, 0.9, 0.99], ["p50_hours", "p90_hours", "p99_hours"])


def author_tag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per author and normalized tag (trimmed, lower-cased; empty and NULL
    left out): distinct tagged posts and their share of the author's tagged
    posts. The window per author runs over one row per tag it used."""
    d = posts(spark, tables).where(F.col("ownerUserId").isNotNull() & F.col("tag").isNotNull())
    tag = F.lower(F.trim(F.col("tag")))
    per_tag = (
        d.select("ownerUserId", tag.alias("tag"), "id")
        .where(F.col("tag") != "")
        .groupBy("ownerUserId", "tag")
        .agg(F.count_distinct("id").alias("n_posts"))
    )
    total = F.sum("n_posts").over(Window.partitionBy("ownerUserId"))
    return per_tag.select("ownerUserId", "tag", "n_posts", (F.col("n_posts") / total).alias("share"))


def question_resolution_time(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag (as stored, NULL its own group): questions whose accepted
    answer is a real answer to them, and the exact median hours from the
    question's creation to that answer's creation. Questions and answers are
    distinct (id, tag, creationDate) and (id, parentId, creationDate) rows."""
    p = posts(spark, tables)
    accepted = (
        p.where((F.col("postTypeId") == QUESTION) & digits_only("acceptedAnswer"))
        .select(
            F.col("id").alias("question_id"),
            "tag",
            F.col("creationDate").alias("asked"),
            F.col("acceptedAnswer").try_cast("bigint").alias("answer_id"),
        )
        .where(F.col("answer_id").isNotNull())
        .distinct()
    )
    answers = (
        p.where(F.col("postTypeId") == ANSWER)
        .select(F.col("id").alias("answer_id"), F.col("parentId").alias("question_id"), F.col("creationDate").alias("answered"))
        .distinct()
    )
    timed = accepted.join(answers, ["question_id", "answer_id"]).select(
        "tag", hours_between("answered", "asked").alias("hours")
    )
    return exact_median_by(timed, "tag", "hours", count_alias="n_resolved", median_alias="median_hours")


def posts_summary_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct posts for every combination of type, tag and year, with all
    subtotals; the all_ flags tell a total from a value that is NULL.

    The combinations of an id meet in one row, which counts once in each total
    it belongs to. So posts are shuffled once, not once per kind of total."""
    dimensions = {"postTypeId": "all_types", "tag": "all_tags", "year": "all_years"}
    rows = posts(spark, tables).select("id", "postTypeId", "tag", F.year(utc_month("creationDate")).alias("year"))
    ids = rows.groupBy("id").agg(F.collect_set(F.struct(*dimensions)).alias("found"))

    def kept(totals: tuple[bool, ...]) -> Column:
        def masked(c: Column) -> Column:
            values = [F.when(F.lit(not t), c[d]).alias(d) for d, t in zip(dimensions, totals)]
            return F.struct(*values, *(F.lit(t).alias(flag) for flag, t in zip(dimensions.values(), totals)))

        return F.array_distinct(F.transform("found", masked))

    every = F.flatten(F.array(*[kept(t) for t in itertools.product((False, True), repeat=3)]))
    return ids.select(F.inline(every)).groupBy(*dimensions, *dimensions.values()).agg(F.count(F.lit(1)).alias("n_posts"))


# --- reference SQL (DuckDB dialect) over the raw ``posts`` and ``users`` tables ---

POPULAR_TAGS_SQL = """
SELECT tag, count(*) AS frequency FROM posts WHERE tag IS NOT NULL
GROUP BY tag ORDER BY frequency DESC, tag LIMIT 5
"""

TOP_SCORES_SQL = "SELECT id, score FROM posts ORDER BY score DESC NULLS LAST, id LIMIT 5"

TOP_SCORES_TAGGED_SQL = """
SELECT id, score, tag FROM posts WHERE tag IS NOT NULL ORDER BY score DESC NULLS LAST, id LIMIT 5
"""

FILTER_NOT_NULL_SQL = "SELECT id, score, tag FROM posts WHERE tag IS NOT NULL"

COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM posts"

TOP_POSTS_PER_TAG_SQL = """
SELECT tag, rank, id, score FROM (
  SELECT tag, id, score,
         row_number() OVER (PARTITION BY tag ORDER BY score DESC NULLS LAST, id) AS rank
  FROM (SELECT DISTINCT * FROM posts) d WHERE tag IS NOT NULL) r
WHERE rank <= 3
"""

TOP_ANSWER_PER_QUESTION_SQL = """
SELECT question_id, answer_id, score FROM (
  SELECT parentId AS question_id, id AS answer_id, score,
         row_number() OVER (PARTITION BY parentId ORDER BY score DESC NULLS LAST, id) AS rn
  FROM posts WHERE postTypeId = 2 AND parentId IS NOT NULL) r
WHERE rn = 1
"""

QUESTION_ANSWER_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts),
q AS (SELECT DISTINCT id FROM d WHERE postTypeId = 1)
SELECT q.id AS question_id,
  (SELECT count(DISTINCT a.id) FROM d a WHERE a.postTypeId = 2 AND a.parentId = q.id) AS n_answers,
  (SELECT max(a.score) FROM d a WHERE a.postTypeId = 2 AND a.parentId = q.id) AS max_answer_score,
  EXISTS (SELECT 1 FROM d r JOIN d a
            ON a.postTypeId = 2 AND a.parentId = r.id AND a.id = TRY_CAST(r.acceptedAnswer AS BIGINT)
          WHERE r.postTypeId = 1 AND r.id = q.id
            AND regexp_full_match(r.acceptedAnswer, '[0-9]+')) AS accepted_valid
FROM q
"""

ACCEPTED_ANSWER_CHECK_SQL = """
WITH refs AS (SELECT DISTINCT id AS question_id, acceptedAnswer FROM posts
              WHERE postTypeId = 1 AND acceptedAnswer IS NOT NULL)
SELECT * FROM (
  SELECT r.question_id, r.acceptedAnswer,
    CASE WHEN NOT regexp_full_match(r.acceptedAnswer, '[0-9]+') THEN 'not_a_number'
         WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = TRY_CAST(r.acceptedAnswer AS BIGINT))
           THEN 'no_such_post'
         WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = TRY_CAST(r.acceptedAnswer AS BIGINT)
                          AND p.postTypeId = 2) THEN 'not_an_answer'
         WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = TRY_CAST(r.acceptedAnswer AS BIGINT)
                          AND p.postTypeId = 2 AND p.parentId = r.question_id) THEN 'other_question'
    END AS problem
  FROM refs r) x
WHERE problem IS NOT NULL
"""

ORPHAN_ANSWERS_SQL = """
WITH pairs AS (SELECT DISTINCT id AS answer_id, parentId FROM posts WHERE postTypeId = 2)
SELECT * FROM (
  SELECT x.answer_id, x.parentId,
    CASE WHEN x.parentId IS NULL THEN 'no_parent'
         WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = x.parentId) THEN 'missing_parent'
         WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = x.parentId AND p.postTypeId = 1)
           THEN 'parent_not_question'
    END AS problem
  FROM pairs x) y
WHERE problem IS NOT NULL
"""

UNANSWERED_QUESTIONS_BY_TAG_SQL = """
WITH q AS (SELECT DISTINCT id, tag FROM posts WHERE postTypeId = 1),
ans AS (SELECT DISTINCT parentId FROM posts WHERE postTypeId = 2 AND parentId IS NOT NULL)
SELECT q.tag, count(DISTINCT q.id) AS n_questions,
       count(DISTINCT CASE WHEN ans.parentId IS NULL THEN q.id END) AS n_unanswered
FROM q LEFT JOIN ans ON ans.parentId = q.id GROUP BY q.tag
"""

USER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts WHERE ownerUserId IS NOT NULL),
names AS (SELECT id, min(name) AS name FROM users GROUP BY id)
SELECT d.ownerUserId, names.name,
       count(DISTINCT CASE WHEN d.postTypeId = 1 THEN d.id END) AS n_questions,
       count(DISTINCT CASE WHEN d.postTypeId = 2 THEN d.id END) AS n_answers,
       coalesce(sum(d.score), 0) AS total_score
FROM d LEFT JOIN names ON names.id = d.ownerUserId
GROUP BY d.ownerUserId, names.name
"""

TOP_USERS_BY_SCORE_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts WHERE ownerUserId IS NOT NULL),
t AS (SELECT ownerUserId, coalesce(sum(score), 0) AS total_score, count(DISTINCT id) AS n_posts
      FROM d GROUP BY ownerUserId)
SELECT row_number() OVER (ORDER BY total_score DESC, ownerUserId) AS rank, ownerUserId, total_score, n_posts
FROM t ORDER BY rank LIMIT 10
"""

TAG_MONTHLY_COUNTS_SQL = """
SELECT tag, CAST(date_trunc('month', timezone('UTC', creationDate)) AS DATE) AS month,
       count(DISTINCT id) AS n_questions
FROM posts WHERE postTypeId = 1 AND tag IS NOT NULL GROUP BY ALL
"""

ANSWER_LATENCY_BY_TAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts),
q AS (SELECT DISTINCT id, tag, creationDate FROM d WHERE postTypeId = 1),
fa AS (SELECT parentId, min(creationDate) AS first_answer FROM d
       WHERE postTypeId = 2 AND parentId IS NOT NULL GROUP BY parentId)
SELECT q.tag, count(*) AS n_answered,
       median((epoch_us(fa.first_answer) - epoch_us(q.creationDate)) / 3600000000.0) AS median_hours
FROM q JOIN fa ON fa.parentId = q.id GROUP BY q.tag
"""

SCORE_HISTOGRAM_SQL = """
SELECT postTypeId,
  CASE WHEN score IS NULL THEN 'null' WHEN score < 0 THEN 'negative' WHEN score = 0 THEN '0'
       WHEN score < 10 THEN '1-9' WHEN score < 100 THEN '10-99' WHEN score < 1000 THEN '100-999'
       ELSE '1000+' END AS bucket,
  count(*) AS n_posts
FROM (SELECT DISTINCT * FROM posts) d GROUP BY ALL
"""

POSTS_DEDUP_SQL = """
SELECT id, postTypeId, acceptedAnswer, parentId, score, tag, ownerUserId, creationDate, loadedAt, title
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loadedAt DESC, score DESC NULLS LAST,
        title DESC NULLS LAST, postTypeId DESC NULLS LAST, acceptedAnswer DESC NULLS LAST,
        parentId DESC NULLS LAST, tag DESC NULLS LAST, ownerUserId DESC NULLS LAST,
        creationDate DESC NULLS LAST) AS rn
      FROM posts) r
WHERE rn = 1
"""

APPROX_EXACT_DISTINCT_USERS_SQL = """
SELECT tag, count(DISTINCT ownerUserId) AS exact_users FROM posts
WHERE tag IS NOT NULL AND ownerUserId IS NOT NULL GROUP BY tag
"""

USER_ANSWER_EDGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts)
SELECT q.ownerUserId AS src, a.ownerUserId AS dst FROM d a JOIN d q ON a.parentId = q.id
WHERE a.postTypeId = 2 AND q.postTypeId = 1 AND a.ownerUserId IS NOT NULL AND q.ownerUserId IS NOT NULL
"""

TAG_GROWTH_BY_YEAR_SQL = """
WITH y AS (
  SELECT lower(trim(tag)) AS tag, year(timezone('UTC', creationDate)) AS year, count(DISTINCT id) AS n_questions
  FROM posts WHERE postTypeId = 1 AND tag IS NOT NULL AND trim(tag) <> '' GROUP BY ALL)
SELECT tag, year, n_questions, n_questions - lag(n_questions) OVER (PARTITION BY tag ORDER BY year) AS change FROM y
"""

ANSWER_LATENCY_HOURS_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts),
q AS (SELECT DISTINCT id, tag, creationDate FROM d WHERE postTypeId = 1),
fa AS (SELECT parentId, min(creationDate) AS first_answer FROM d
       WHERE postTypeId = 2 AND parentId IS NOT NULL GROUP BY parentId)
SELECT q.tag, (epoch_us(fa.first_answer) - epoch_us(q.creationDate)) / 3600000000.0 AS hours
FROM q JOIN fa ON fa.parentId = q.id
"""

AUTHOR_TAG_PROFILE_SQL = """
WITH t AS (
  SELECT ownerUserId, lower(trim(tag)) AS tag, count(DISTINCT id) AS n_posts FROM posts
  WHERE ownerUserId IS NOT NULL AND tag IS NOT NULL AND trim(tag) <> '' GROUP BY ALL)
SELECT ownerUserId, tag, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY ownerUserId) AS share FROM t
"""

QUESTION_RESOLUTION_TIME_SQL = """
WITH q AS (SELECT DISTINCT id AS question_id, tag, creationDate AS asked,
                  TRY_CAST(acceptedAnswer AS BIGINT) AS answer_id
           FROM posts WHERE postTypeId = 1 AND regexp_full_match(acceptedAnswer, '[0-9]+')),
a AS (SELECT DISTINCT id AS answer_id, parentId AS question_id, creationDate AS answered
      FROM posts WHERE postTypeId = 2)
SELECT q.tag, count(*) AS n_resolved,
       median((epoch_us(a.answered) - epoch_us(q.asked)) / 3600000000.0) AS median_hours
FROM q JOIN a ON a.question_id = q.question_id AND a.answer_id = q.answer_id
WHERE q.answer_id IS NOT NULL GROUP BY q.tag
"""
POSTS_SUMMARY_CUBE_SQL = """
SELECT postTypeId, tag, CAST(year AS INT) AS year, grouping(postTypeId) = 1 AS all_types, grouping(tag) = 1 AS all_tags,
  grouping(year) = 1 AS all_years, count(DISTINCT id) AS n_posts
FROM (SELECT *, year(timezone('UTC', creationDate)) AS year FROM posts) GROUP BY CUBE (postTypeId, tag, year)
"""
