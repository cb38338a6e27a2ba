"""The corpus pipeline on a table with nulls, repeated rows and repeated keys."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import decontamination
from tests.conftest import data_root


def test_every_stage_takes_effect(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # a secret made up for the test, and a passage that the benchmark holds
    passage = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 200").first().text
    added = [(-1, "the harbour was quiet that night and password=hunter22x lay in the log"), (-2, passage)]
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id BIGINT, text STRING"), allowMissingColumns=True)
    sizes, columns = [docs.count()], docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        sizes.append(docs.count())
        if name != "source mixing":
            assert docs.columns == columns and sizes[-1] <= sizes[-2]
        if name == "benchmark decontamination":
            assert docs.where("doc_id = -2").isEmpty() and not docs.where("doc_id = -1").isEmpty()
            left = decontamination.overlap(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
            assert left.where("contaminated").isEmpty()
        if name == "secrets":
            assert sizes[-1] == sizes[-2] and docs.where(F.col("text").contains("hunter22x")).isEmpty()
    assert sizes[-1] > 0
