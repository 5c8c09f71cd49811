"""Weekly training: label, split and weight users, fit, evaluate, promote above the gate, score; and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.ml import metrics
from riskloom.ml.scoring import payment_users, score_transactions
from riskloom.ml.training import (
    ForestParams, class1_probability, class_weights, fit_forest, stratified_split,
)
from riskloom.session import run_dir
from riskloom.sources.store import StoredTable
from riskloom.sources.tables import write_once

MIN_AUC = 0.90

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("promoted_at", T.TimestampType()),
])


class ModelRegistry:
    """Saved models under ``<root>/models/<version>`` and a table of promoted versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.promotions = StoredTable(spark, f"{self.root}/promotions", "model_version", REGISTRY_SCHEMA, buckets=1)

    def model_path(self, version: str) -> str:
        return f"{self.root}/models/{version}"

    def save(self, model: PipelineModel, version: str) -> str:
        path = self.model_path(version)
        model.write().save(path)
        return path

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.load(self.model_path(version))

    def promote(self, version: str, auc: float) -> None:
        row = [(version, self.model_path(version), float(auc), dt.datetime.now(dt.timezone.utc))]
        self.promotions.append(self.spark.createDataFrame(row, REGISTRY_SCHEMA))

    def promoted_version(self) -> str | None:
        """The most recently promoted version."""
        rows = self.promotions.read().orderBy(F.col("promoted_at").desc()).limit(1).collect()
        return rows[0]["model_version"] if rows else None


def train_and_evaluate(rows: DataFrame, registry: ModelRegistry, version: str = "1",
                       min_auc: float | None = MIN_AUC, params: ForestParams | None = None,
                       test: float = 0.2, seed: int = 42) -> tuple[DataFrame, PipelineModel]:
    """Fit the forest on the train split of ``rows`` (user_id, features, label) and evaluate it.

    Saves the model under ``version`` and promotes it only when the test AUC
    reaches ``min_auc``; None promotes any model. Returns the one-row report and the model.
    """
    kept = write_once(rows, run_dir(rows.sparkSession, "training"))  # read by the split, the sizes of its classes and the test
    if kept.isEmpty():
        raise ValueError("no training rows")
    split = stratified_split(kept, test, seed).persist()
    weights = class_weights(split)
    train = rows.join(weights, ["user_id", "label"]).persist()
    test_rows = kept.join(split.filter(F.col("is_test")).select("user_id"), "user_id")
    model = fit_forest(train, params)
    scored = class1_probability(model, test_rows).select(
        F.col("probability_1").alias("score"), "label")
    scored = write_once(scored, run_dir(rows.sparkSession, "evaluations"))  # the report reads the scores twice
    report = metrics.evaluation_report(scored, min_auc or 0.0).first()
    promote = min_auc is None or bool(report["promote"])
    sizes = split.groupBy("is_test").count().collect()
    n_test = sum(r["count"] for r in sizes if r["is_test"])
    n_train = sum(r["count"] for r in sizes if not r["is_test"])
    registry.save(model, version)
    if promote:
        registry.promote(version, report["auc"])
    split.unpersist()
    train.unpersist()
    out = rows.sparkSession.createDataFrame(
        [(version, report["auc"], report["precision"], report["recall"], n_train, n_test,
          promote)],
        "model_version string, auc double, precision double, recall double, train_rows bigint, "
        "test_rows bigint, promote boolean")
    return out, model


def score_new_payments(landed: DataFrame, cache: DataFrame, registry: ModelRegistry, log: StoredTable, as_of) -> DataFrame:
    """Score the payments that ``log`` lacks with the promoted model, append them and return the log."""
    version = registry.promoted_version()
    if version is None:
        raise ValueError("no model is promoted")
    payments = payment_users(landed)
    if log.exists():
        payments = payments.join(log.read().select("transaction_id"), "transaction_id", "left_anti")
    return log.append(score_transactions(payments, cache, registry.load(version), version, as_of))


def backtest(rows: DataFrame, params: ForestParams | None = None) -> tuple[DataFrame, Row]:
    """Fit the forest on the rows whose ``split`` is 'train' and score all of them.

    ``rows`` has ``transaction_id``, ``split``, ``features`` and ``is_fraud``. Returns them with
    ``fraud_probability``, and the evaluation of the test rows.
    """
    train = rows.where("split = 'train'").select("transaction_id", "features", F.col("is_fraud").alias("label"))
    if train.isEmpty():
        raise ValueError("no payments to train on before the cut")
    weights = class_weights(train.withColumn("is_test", F.lit(False)), "transaction_id").drop("label")
    weighted = train.join(weights, "transaction_id").persist()
    model = fit_forest(weighted, params)
    weighted.unpersist()
    scored = class1_probability(model, rows).withColumnRenamed("probability_1", "fraud_probability")
    report = metrics.evaluation_report(scored.where("split = 'test'"), score="fraud_probability", label="is_fraud")
    return scored, report.first()
