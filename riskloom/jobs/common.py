"""Shared inputs of the jobs: the period's defaults and the silver frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.labels import effective_fraud_labels
from riskloom.operators.marts import fraud_features
from riskloom.operators.staging import enrich_transactions, stage_transactions
from riskloom.sources.tables import load_merchant_dimension, read_table

# The reporting period's as-of time: the end of the 30 days the tables cover.
AS_OF = "2026-03-31T00:00:00+00:00"
# The previous feature refresh used by the incremental jobs.
PREVIOUS_REFRESH = "2026-03-29T00:00:00+00:00"


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_payments")


def merchants(spark: SparkSession, root: str) -> DataFrame:
    return load_merchant_dimension(read_table(spark, root, "merchants"))


def staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_transactions(landed(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_transactions(staged(spark, root), merchants(spark, root))


def effective_labels(spark: SparkSession, root: str) -> DataFrame:
    return effective_fraud_labels(read_table(spark, root, "fraud_labels"))


def feature_mart(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return fraud_features(enriched(spark, root), as_of, days)
