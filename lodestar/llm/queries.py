"""Each operator applied to the whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    decontamination, fm_index, license_scan, main_text, mixing, nearest, secret_scan, simhash, suffix_levels, token_alignment, toxicity,
)
from lodestar.sources.tables import read_table


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the group of near copies they belong to."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, by a model learned from the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with the words they share with benchmark items in runs of 13."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all finds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.scan().alias("s")).select("doc_id", "s.base", "s.spans")

    def places(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(places("base").cast("binary"), 256).alias("base_sha256"), places("spans").alias("spans"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies", "virtual_finish")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and wordings in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", license_scan.scan().alias("s"))
    return docs.select("doc_id", "s.*").withColumns({c: F.concat_ws(",", c) for c in ("base_labels", "labels")}).drop("spans")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors to every 50th one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", main_text.extract().alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    return suffix_levels.remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the runs of 35 words that occur more than once."""
    return fm_index.remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document; the variable
    TOKENIZER_DIR names the folder of their files."""
    return token_alignment.align(read_table(spark, sf_dir, "documents"))
