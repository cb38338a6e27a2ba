"""Text models over feed descriptions and question titles.

Every job splits its rows by a fixed rule into training rows and held-out
rows, fits on the training rows only, saves the fitted model under the run
folder, and writes a metrics table (held-out score and the baseline it must
beat) next to it. The returned DataFrame holds the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import learning as ml
from lodestar.operators import relational as rel
from lodestar.plans import feeds, posts
from lodestar.workspace import run_folder

SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


@dataclass
class ModelRun:
    predictions: DataFrame
    metrics: DataFrame
    model_path: str


def id_number_held_out(id_col: str = "ID") -> F.Column:
    """Held-out items: the number after the ID's last '-' is divisible by 5."""
    number = F.regexp_extract(F.col(id_col), r"-([0-9]+)$", 1)
    return (number != "") & (F.pmod(number.cast("decimal(38,0)"), F.lit(5)) == 0)


def _feed_texts(spark: SparkSession, tables: str) -> DataFrame:
    it = feeds.items(spark, tables).where(F.col("ID").isNotNull())
    return it.withColumn("text", F.coalesce(F.col("Description"), F.lit(""))).withColumn("held_out", id_number_held_out())


def _latest_text_per_id(items: DataFrame) -> DataFrame:
    """One description per ID: the one of its latest occurrence."""
    order = [F.col("feed_year"), F.col("fetchedAt"), F.col("file_id"), F.col("item_pos")]
    return rel.latest_per_key(items, ["ID"], order, ["text"])


def _write_metrics(spark: SparkSession, folder: str, rows: list[tuple[str, float]]) -> DataFrame:
    metrics = spark.createDataFrame(rows, "metric STRING, value DOUBLE")
    metrics.coalesce(1).write.mode("overwrite").json(f"{folder}/metrics")
    return spark.read.schema("metric STRING, value DOUBLE").json(f"{folder}/metrics")


def severity_model(spark: SparkSession, tables: str) -> ModelRun:
    """Naive Bayes over description words predicting the CVSS v3 severity
    (LOW, MEDIUM, HIGH, CRITICAL) of every ID."""
    folder = run_folder(spark, "cve_severity_classifier")
    items = _feed_texts(spark, tables).persist()
    labelled = items.where(F.col("baseSeverity").isin(SEVERITIES)).withColumnRenamed("baseSeverity", "label")
    train = labelled.where(~F.col("held_out"))
    model = ml.fit_text_classifier(train, "text", "label")
    model.write().overwrite().save(f"{folder}/model")
    per_id = model.transform(_latest_text_per_id(items)).select(
        "ID", F.col("predicted_label").alias("predicted_severity")
    )
    per_id.write.mode("overwrite").parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    held = labelled.where("held_out").join(predictions, "ID")
    accuracy = held.agg(F.avg((F.col("label") == F.col("predicted_severity")).cast("double"))).first()[0]
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / max(train.count(), 1)
    metrics = _write_metrics(spark, folder, [("held_out_accuracy", accuracy or 0.0), ("majority_baseline", majority)])
    items.unpersist()
    return ModelRun(predictions, metrics, f"{folder}/model")


def cve_severity_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted severity for every vulnerability ID."""
    return severity_model(spark, tables).predictions


def score_model(spark: SparkSession, tables: str) -> ModelRun:
    """Ridge regression over description words and word pairs predicting
    the CVSS v3 base score (clipped to 0-10) of every ID."""
    folder = run_folder(spark, "cve_base_score_regression")
    items = _feed_texts(spark, tables).persist()
    labelled = items.where(F.col("baseScore").isNotNull())
    train = labelled.where(~F.col("held_out"))
    model = ml.fit_text_regressor(train, "text", "baseScore")
    model.write().overwrite().save(f"{folder}/model")
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
    per_id = model.transform(_latest_text_per_id(items)).select("ID", clipped.alias("predicted_score"))
    per_id.write.mode("overwrite").parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    mean = train.agg(F.avg("baseScore")).first()[0] or 0.0
    held = labelled.where("held_out").join(predictions, "ID")
    errs = held.agg(
        F.avg(F.abs(F.col("predicted_score") - F.col("baseScore"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("baseScore"))).alias("base"),
    ).first()
    metrics = _write_metrics(
        spark, folder, [("held_out_mae", errs["mae"] or 0.0), ("mean_baseline_mae", errs["base"] or 0.0)]
    )
    items.unpersist()
    return ModelRun(predictions, metrics, f"{folder}/model")


def cve_base_score_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted v3 base score for every vulnerability ID."""
    return score_model(spark, tables).predictions


def tag_model(spark: SparkSession, tables: str) -> ModelRun:
    """Token-vote model from question title words to normalized tags
    (trimmed, lower-cased); suggests a tag for held-out (id divisible by 5)
    and untagged questions."""
    folder = run_folder(spark, "question_tag_suggestion")
    q = posts.distinct_posts(spark, tables).where(
        (F.col("postTypeId") == posts.QUESTION) & F.col("title").isNotNull()
    )
    label = F.lower(F.trim(F.col("tag")))
    q = q.select("id", "title", F.when(label != "", label).alias("label")).persist()
    held = (F.col("id") % 5) == 0
    train = q.where(~held & F.col("label").isNotNull())
    model = ml.fit_token_votes(train, "title", "label")
    model.save(f"{folder}/model")
    targets = q.where(held | F.col("label").isNull()).select("id", "title").distinct()
    suggested = ml.predict_token_votes(model, targets, "id", "title", "suggested_tag")
    suggestions = rel.latest_per_key(suggested, ["id"], [F.col("suggested_tag")], ["suggested_tag"])
    suggestions.write.mode("overwrite").parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    scored = q.where(held & F.col("label").isNotNull()).join(predictions, "id")
    accuracy = scored.agg(F.avg((F.col("label") == F.col("suggested_tag")).cast("double"))).first()[0]
    metrics = _write_metrics(
        spark, folder, [("held_out_accuracy", accuracy or 0.0), ("majority_baseline", model.fallback_share)]
    )
    q.unpersist()
    return ModelRun(predictions, metrics, f"{folder}/model")


def question_tag_suggestion(spark: SparkSession, tables: str) -> DataFrame:
    """Suggested tag for every held-out or untagged question."""
    return tag_model(spark, tables).predictions
