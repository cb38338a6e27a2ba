"""From raw documents to a training mix, in stages that are written one by one.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, secrets are masked, and the sources are mixed
by weight. Each stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, mixing, secret_scan, simhash, toxicity
from lodestar.llm.common import Steps
from lodestar.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_severity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash, 3-word shingles and 3 bits."""
    return simhash.without_near_duplicates(docs, shingle=3, most_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which under one word in 20 stands in a passage of the benchmark."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    clean = decontamination.overlap(packed, read_table(spark, sf_dir, "benchmark")).where("NOT contaminated")
    return clean.select([F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in its order: a row for each copy of a document that it takes."""
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written and read again."""
    steps = Steps(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = steps.cut(stage(spark, docs, sf_dir))
    return docs
