"""Toxicity as an ordered severity grade, by a cumulative-link model.

The model gives a text one score, the sum of the weights of its distinct
words, and compares it with one threshold per grade:
P(grade >= k) = 1 / (1 + exp(threshold_k - score)). The weights are shared by
all thresholds. The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import Steps, decoded

WORDS = re.compile(r"[^\W\d_]+")
#: Distinct tell-tale words from which a toxic text has grade 1, 2 and 3.
GRADES = (0, 2, 5)


def text_words(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and rising thresholds; ``weights`` is empty where nothing could be learned."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: tuple[float, ...] = (np.inf,)

    @property
    def even(self) -> float:
        """The severity of a text for which grade 0 and higher grades are equally likely."""
        if not self.weights:
            return np.inf
        return float((1 / (1 + np.exp(np.array(self.thresholds) - self.thresholds[0]))).sum())

    def severity(self, texts: list[str | None]) -> np.ndarray:
        """Expected grade of each text, 0 to the number of thresholds."""
        known = self.weights
        scores = np.array([sum(known[w] for w in text_words(t) & known.keys()) for t in texts], dtype=float)
        return (1 / (1 + np.exp(np.subtract.outer(np.array(self.thresholds), scores)))).sum(axis=0)

    def column(self, text: str = "text") -> Column:
        """Expected severity as a column. Texts that are NULL or empty score as texts without known words."""
        score = self.severity

        @F.arrow_udf("double")
        def severity(texts: pa.Array) -> pa.Array:
            return pa.array(score(decoded(texts)), pa.float64())

        return severity.asNondeterministic()(F.col(text).cast("binary"))


def fit_cumulative_link(rows: list[np.ndarray], grades: np.ndarray, n_words: int, penalty: float = 0.02, rounds: int = 600):
    """Weights and thresholds of greatest likelihood, less a squared penalty on
    the weights, by gradient steps. ``rows`` has the word numbers of each text."""
    top = int(grades.max())
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    word = np.concatenate(rows).astype(int) if len(text) else np.zeros(0, int)
    # the first threshold and the logarithms of the gaps above it keep the order
    params = np.r_[np.zeros(n_words), 2.0, np.zeros(top - 1)]
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        w, gaps = params[:n_words], np.exp(params[n_words + 1 :])
        edges = np.r_[-np.inf, params[n_words] + np.r_[0, np.cumsum(gaps)], np.inf]
        score = np.bincount(text, w[word], len(rows))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - edges, -500, 500)))
        low, high = below[np.arange(len(rows)), grades], below[np.arange(len(rows)), grades + 1]
        p = np.maximum(high - low, 1e-12)
        slope = 1 - high - low  # of the loss, by the score
        by_edge = np.zeros(top + 2)
        np.add.at(by_edge, grades + 1, -high * (1 - high) / p)
        np.add.at(by_edge, grades, low * (1 - low) / p)
        after = np.cumsum(by_edge[1:-1][::-1])[::-1]
        grad = np.r_[np.bincount(word, slope[text], n_words) + 2 * penalty * w, after[0], after[1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    thresholds = params[n_words] + np.r_[0, np.cumsum(np.exp(params[n_words + 1 :]))]
    return params[:n_words], tuple(map(float, thresholds))


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 20_000, seed: int = 5) -> SeverityModel:
    """Learn from at most ``sample`` labelled documents, drawn by a hash of doc_id.

    ``labels`` says toxic (1) or not (0). Words are chosen by how much more
    often than by chance they occur in toxic texts, or in clean ones; at most
    ``vocabulary`` are kept. The grade of a toxic text follows from how many
    tell-tale words it has. Copies of a text count once. Unlabelled rows are not
    used, and labels of one kind only give a model that finds nothing."""
    steps = Steps(docs.sparkSession, "fit_severity")
    drawn = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    drawn = drawn.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample)

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_words(t)) for t in decoded(texts)], pa.list_(pa.string()))

    bags = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", distinct_words(F.col("text").cast("binary")).alias("words"))
    bags = steps.cut(bags.groupBy("words").agg(F.max("toxic").alias("toxic")))
    n, bad = bags.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return SeverityModel()
    rate = bad / n
    seen = bags.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    surprise = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    chosen = seen.where("n >= 3").withColumn("z", surprise).where("abs(z) >= 4.5").orderBy(F.desc(F.abs("z")), "word").limit(vocabulary)
    words = {r.word: (i, r.z > 0) for i, r in enumerate(chosen.collect())}
    if not words:
        return SeverityModel()

    telling = list(words)
    known = bags.select("toxic", F.array_intersect("words", F.lit(telling) if telling else F.array()).alias("words")).collect()
    rows = [np.array([words[w][0] for w in r.words], int) for r in known]
    found = np.array([sum(words[w][1] for w in r.words) for r in known])
    grades = np.where([r.toxic == 1 for r in known], np.searchsorted(GRADES, found, side="right"), 0)
    grades = np.unique(grades, return_inverse=True)[1]  # grades that no text has are left out
    weights, thresholds = fit_cumulative_link(rows, grades, len(words))
    return SeverityModel(dict(zip(telling, map(float, weights))), thresholds)


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade) and ``toxic``: grade 1 or more is likelier than grade 0."""
    return docs.withColumn("severity", model.column()).withColumn("toxic", F.col("severity") >= F.lit(model.even))


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` whose text isn't toxic, NULL texts included."""
    return docs.where(model.column() < F.lit(model.even))
