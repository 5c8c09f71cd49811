"""Scoring payments with a fitted model and the users' online features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import probability_tier
from riskloom.ml.training import class1_probability
from riskloom.operators.features import feature_array, lookup_features
from riskloom.sources.schemas import FEATURE_NAMES

SCORE_COLUMNS = ["transaction_id", "user_id", "fraud_probability", "risk_tier", "model_version",
                 "feature_source"]


def payment_users(landed: DataFrame) -> DataFrame:
    """One row per transaction id with a user: the user of its earliest landing (ties: smallest id)."""
    return (landed.filter(F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.min_by("user_id", F.struct("loaded_at", "user_id")).alias("user_id")))


def score_users(model: PipelineModel, user_features: DataFrame) -> DataFrame:
    """Class-1 probability per user from looked-up features (``feature_source`` kept)."""
    rows = user_features.select(
        "user_id", "feature_source", feature_array(*[F.col(n) for n in FEATURE_NAMES]).alias("features"))
    return class1_probability(model, rows).select("user_id", "feature_source", "probability_1")


def score_transactions(payments: DataFrame, cache: DataFrame, model: PipelineModel, version: str,
                       as_of) -> DataFrame:
    """Score each payment with its user's online features.

    The model sees only user-level features, so every distinct user is
    scored once and the scores are joined back to the payments, instead of
    running the forest once per payment. ``fraud_probability`` is rounded to
    4 places; the tier is taken from the unrounded value.
    """
    users = payments.select("user_id").distinct()
    scores = score_users(model, lookup_features(users, cache, as_of))
    return (payments.select("transaction_id", "user_id").join(scores, "user_id")
            .select("transaction_id", "user_id",
                    F.round("probability_1", 4).alias("fraud_probability"),
                    probability_tier(F.col("probability_1")).alias("risk_tier"),
                    F.lit(version).alias("model_version"),
                    "feature_source",
                    F.col("probability_1").alias("raw_probability")))
