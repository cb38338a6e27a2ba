"""Ranked text search over a stored inverted index.

The index is a versioned table with one row per word of a document: word, key,
place (which version of the document it belongs to) and n (how often the word
occurs). A row with the empty word stands for the document itself and counts
all its words; its n is NULL where the document has no text. Rows are sorted
by word, so a search reads only the row groups that may hold its words, and a
word that is in every document is spread over many files.

New documents, and new texts of known ones, are added as another version
without touching what is stored. The text with the greatest place counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources import versioned

#: How soon repetitions of a word stop to matter, and how much long texts are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def search_words(text: str | Column) -> Column:
    """Maximal runs of letters and digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), lambda w: F.lower(w))


def counted(words: str | Column) -> Column:
    """The distinct words of an array, each with how often it occurs."""

    def runs(ordered: Column) -> Column:
        at = F.transform(ordered, lambda _, i: i)
        starts = F.filter(at, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))

        def lengths(s: Column) -> Column:
            end = lambda k: F.coalesce(F.get(s, k + 1), F.size(ordered))
            return F.transform(s, lambda i, k: F.struct(F.get(ordered, i).alias("word"), (end(k) - i).cast("bigint").alias("n")))

        return F.get(F.transform(F.array(starts), lengths), F.lit(0))

    # one-element arrays name what is used many times, so it is computed once
    return F.get(F.transform(F.array(F.array_sort(words)), runs), F.lit(0))


def add_texts(spark: SparkSession, index: str, texts: DataFrame, key: str, text: str, place: Sequence[str]) -> int:
    """Add one row of ``texts`` per ``key`` to the index; returns the new version.

    ``place`` names the columns that order the texts of a key. Adding the same
    rows again changes no search."""
    split = texts.select(F.col(key).alias("key"), F.struct(*place).alias("place"), search_words(text).alias("words"))
    length = F.when(F.col("words").isNotNull(), F.size("words")).cast("bigint")
    document = F.array(F.struct(F.lit("").alias("word"), length.alias("n")))
    # counted within each text: grouping the words of all texts would hold them in memory
    listed = F.concat(document, F.coalesce(counted("words"), F.array()))
    rows = split.select("key", "place", F.inline(listed)).select("word", "key", "place", "n")
    return versioned.commit(spark, index, rows.repartitionByRange("word", "key").sortWithinPartitions("word", "key"))


def search(spark: SparkSession, index: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant documents of every search by BM25: search, rank, key, score.

    Words of a search count once, in any order and case. Scores are rounded to
    six decimals, and ties go to the smaller key. Only the words of the
    searches reach the driver."""
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search STRING")
    asked = asked.select("search", F.explode(F.array_distinct(search_words("search"))).alias("word"))
    wanted = sorted({r.word for r in asked.select("word").distinct().collect()})

    # every document with its length and those words of the searches that its latest text holds
    stored = versioned.read_all(spark, index).where(F.col("word").isin(["", *wanted]))
    texts = stored.repartition("key").groupBy("key", "place").agg(
        F.collect_set(F.struct("word", "n")).alias("found"), F.max(F.when(F.col("word") == "", F.col("n"))).alias("length")
    )
    latest = texts.groupBy("key").agg(F.max_by(F.struct("found", "length"), "place").alias("text"))
    latest = latest.select("key", "text.*").where("length IS NOT NULL")

    totals = latest.agg(F.struct(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean")).alias("totals")).scalar()
    hits = latest.select("key", "length", F.inline("found")).where("word <> ''")
    # one row per word and search that asks for it
    terms = asked.join(hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders")), "word")
    rarity = F.log(1 + (totals["texts"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / totals["mean"])
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)
    scored = hits.join(F.broadcast(terms), "word").groupBy("search", "key").agg(F.round(F.sum(weight), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "key"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("search", "rank", "key", "score")
