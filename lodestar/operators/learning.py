"""Text models on Spark ML and DataFrame aggregations.

* ``fit_text_classifier`` - multinomial Naive Bayes over hashed word counts.
* ``fit_text_regressor``  - ridge regression over hashed binary unigrams and
  bigrams.
* ``fit_token_votes`` / ``predict_token_votes`` - a token-to-label
  association model for large label sets: for every title word, the label it
  co-occurs with most often and how reliably; a text gets the label of its
  most reliable word, or the most frequent label when no word beats it. It is
  learned with two aggregations and applied with one join on the word, so
  its size grows with the vocabulary, never with words x labels.

Hashed features keep model size fixed whatever the vocabulary; all fitting is
distributed by Spark ML (per-partition sufficient statistics, tree-aggregated).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\W+"


def fit_text_classifier(train: DataFrame, text_col: str, label_col: str, bits: int = 16) -> PipelineModel:
    """Naive Bayes on word counts; the fitted model adds ``predicted_label``."""
    indexer = StringIndexer(inputCol=label_col, outputCol="_label").fit(train)
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << bits),
        indexer,
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw"),
        IndexToString(inputCol="_prediction", outputCol="predicted_label", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_text_regressor(
    train: DataFrame, text_col: str, label_col: str, bits: int = 16, reg: float = 1.0, max_iter: int = 100
) -> PipelineModel:
    """Ridge regression on binary unigram and bigram features; the fitted
    model adds ``prediction``."""
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        HashingTF(inputCol="_tokens", outputCol="_uni", numFeatures=1 << bits, binary=True),
        HashingTF(inputCol="_bigrams", outputCol="_bi", numFeatures=1 << bits, binary=True),
        VectorAssembler(inputCols=["_uni", "_bi"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=label_col, regParam=reg, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(train)


def word_set(text: Column) -> Column:
    """Distinct lower-cased words of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), TOKEN_PATTERN), lambda w: w != ""))


@dataclass
class TokenVotes:
    """A fitted token-vote model: one row per word (word, label, score) and
    the fallback label with its share of the training rows."""

    votes: DataFrame
    fallback: str
    fallback_share: float

    def save(self, path: str) -> None:
        self.votes.write.mode("overwrite").parquet(f"{path}/votes")
        self.votes.sparkSession.createDataFrame(
            [(self.fallback, self.fallback_share)], "fallback STRING, share DOUBLE"
        ).write.mode("overwrite").json(f"{path}/fallback")


def fit_token_votes(train: DataFrame, text_col: str, label_col: str, smoothing: float = 2.0) -> TokenVotes:
    """Per word: the label it co-occurs with most often and a smoothed
    reliability ``count(word, label) / (count(word) + smoothing)``. Words
    no more reliable than the most frequent label's share are dropped."""
    labelled = train.where(F.col(label_col).isNotNull()).select(word_set(F.col(text_col)).alias("_w"), F.col(label_col).alias("label"))
    totals = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    top = totals.orderBy(F.desc("n"), F.asc("label")).first()
    fallback, share = top["label"], top["n"] / max(labelled.count(), 1)
    pairs = labelled.select(F.explode("_w").alias("word"), "label").groupBy("word", "label").agg(F.count(F.lit(1)).alias("c"))
    per_word = pairs.groupBy("word").agg(
        F.sum("c").alias("n_word"), F.max_by(F.struct("c", "label"), F.struct("c", F.col("label"))).alias("best")
    )
    votes = per_word.select(
        "word", F.col("best.label").alias("label"), (F.col("best.c") / (F.col("n_word") + smoothing)).alias("score")
    ).where(F.col("score") > share)
    return TokenVotes(votes=votes, fallback=fallback, fallback_share=share)


def predict_token_votes(model: TokenVotes, df: DataFrame, id_col: str, text_col: str, out_col: str) -> DataFrame:
    """``id_col, out_col`` for every row of ``df``: the label of its most
    reliable word (ties by word), else the fallback label."""
    words = df.select(id_col, F.explode(word_set(F.col(text_col))).alias("word"))
    hits = words.join(model.votes, "word").groupBy(id_col).agg(
        F.max_by("label", F.struct(F.col("score"), F.col("word"))).alias("_best")
    )
    return df.select(id_col).join(hits, id_col, "left").select(
        id_col, F.coalesce(F.col("_best"), F.lit(model.fallback)).alias(out_col)
    )
