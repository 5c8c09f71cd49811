"""Confirmed fraud outcomes and the analyses that join them to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def effective_fraud_labels(labels: DataFrame) -> DataFrame:
    """Current outcome per labelled transaction: the latest label wins.

    ``max(struct(labeled_at, is_fraud))`` picks the latest label and, among
    labels tied on time, the fraud verdict. It is an ordinary aggregate, so
    it combines map-side before the shuffle on the id.
    """
    return (labels.groupBy("transaction_id")
            .agg(F.max(F.struct("labeled_at", "is_fraud")).alias("_last"),
                 F.count(F.lit(1)).alias("label_count"))
            .select("transaction_id",
                    F.col("_last.is_fraud").cast("int").alias("is_fraud"),
                    F.col("_last.labeled_at").alias("labeled_at"),
                    "label_count"))


def fraud_ids(effective: DataFrame) -> DataFrame:
    """Ids whose effective label is fraud, one row each."""
    return effective.filter(F.col("is_fraud") == 1).select("transaction_id")


def merchant_fraud_rates(enriched: DataFrame, effective: DataFrame) -> DataFrame:
    """Confirmed fraud rate per merchant category over distinct transaction ids."""
    ids = enriched.select("merchant_category", "transaction_id").distinct()
    outcome = effective.select("transaction_id", "is_fraud")
    return (ids.join(outcome, "transaction_id", "left")
            .groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count("is_fraud").alias("labelled_transactions"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_transactions"))
            .withColumn("fraud_rate", F.try_divide(F.col("fraud_transactions").cast("double"),
                                                   F.col("labelled_transactions").cast("double"))))


def user_outcomes(staged: DataFrame, effective: DataFrame) -> DataFrame:
    """Per user with labelled payments: ``is_fraud`` 1 when any of them is fraud."""
    return (staged.filter(F.col("user_id").isNotNull())
            .select("user_id", "transaction_id")
            .join(effective.select("transaction_id", "is_fraud"), "transaction_id")
            .groupBy("user_id")
            .agg(F.max("is_fraud").cast("int").alias("is_fraud")))


def risk_tier_fraud_outcomes(profiles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of labelled users with confirmed fraud per rule-based risk tier."""
    return (profiles.select("user_id", "risk_tier")
            .join(outcomes, "user_id", "left")
            .groupBy("risk_tier")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count("is_fraud").alias("labelled_users"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_users"))
            .withColumn("fraud_share", F.try_divide(F.col("fraud_users").cast("double"),
                                                    F.col("labelled_users").cast("double"))))
