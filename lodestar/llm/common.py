"""Helpers shared by the text operators: step tables and connected components."""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import run_folder

#: Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Bytes that end a plain word become spaces; A-Z become a-z.
PLAIN_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def decoded(texts: pa.Array, errors: str = "replace") -> list[str | None]:
    """Texts from a column of bytes. Strings of a table needn't be valid UTF-8."""
    return [None if t is None else t.decode("utf-8", errors) for t in texts.to_pylist()]


class Steps:
    """Numbered step tables in a new folder under ``spark.checkpoint.dir``.

    A step is computed once, survives lost executors and ends the lineage."""

    def __init__(self, spark, job: str):
        self.spark, self.folder, self.numbers = spark, run_folder(spark, job), itertools.count()

    def cut(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/step-{next(self.numbers):03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, steps: Steps) -> DataFrame:
    """Connected components of the links (u, v): one row (node, root) for every
    node that isn't the smallest of its component, which is the root.

    Large-star and small-star steps alternate until the links no longer
    change. Each is a grouped minimum, combined before its shuffle, and a join
    back, so a node with very many links is never gathered in one task."""
    links = steps.cut(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = seen
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = steps.cut(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = steps.cut(small.union(least.select("u", F.col("low").alias("v"))).distinct())
