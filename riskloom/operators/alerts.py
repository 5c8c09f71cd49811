"""Alert rules over the dead-letter topic and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import probability_tier, successful_prediction
from riskloom.functions.time import utc_date
from riskloom.operators.monitoring import window_counts

ERROR_RATE_LIMIT = 0.01
SPIKE_FACTOR = 2.0
BASELINE_DAYS = 7


def dlq_alert(dead_letters: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Windows with at least one dead letter, redelivered copies included."""
    return window_counts(dead_letters, "timestamp", duration, "dead_letters")


def error_rate_alert(predictions: DataFrame, duration: str = "5 minutes",
                     limit: float = ERROR_RATE_LIMIT) -> DataFrame:
    """Windows where the share of failed requests is strictly above ``limit``."""
    agg = (predictions.groupBy(F.window("predicted_at", duration).alias("w"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status_code") != 200).alias("failed")))
    rate = F.col("failed").cast("double") / F.col("requests").cast("double")
    return (agg.select(F.col("w.start").alias("window_start"), "requests", "failed", rate.alias("error_rate"))
            .filter(F.col("error_rate") > limit))


def fraud_spike_alert(predictions: DataFrame, factor: float = SPIKE_FACTOR,
                      baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Days whose high-tier share is more than ``factor`` times that of the previous days.

    Daily counts are one small aggregate; each day's counts are then routed to
    the ``baseline_days`` following days and summed there, which gives every
    day its pooled baseline with an equi-join instead of a global window.
    """
    daily = (predictions.filter(successful_prediction())
             .groupBy(utc_date(F.col("predicted_at")).alias("day"))
             .agg(F.count_if(probability_tier(F.col("fraud_probability")) == "high").alias("high"),
                  F.count(F.lit(1)).alias("total")))
    baseline = (daily.select("day", "high", "total",
                             F.explode(F.sequence(F.lit(1), F.lit(baseline_days))).alias("_k"))
                .select(F.date_add(F.col("day"), F.col("_k")).alias("day"),
                        F.col("high").alias("_bh"), F.col("total").alias("_bt"))
                .groupBy("day").agg(F.sum("_bh").alias("_bh"), F.sum("_bt").alias("_bt")))
    joined = daily.join(baseline, "day")
    high_share = F.col("high").cast("double") / F.col("total").cast("double")
    base_share = F.col("_bh").cast("double") / F.col("_bt").cast("double")
    return (joined.filter(F.col("_bt") > 0)
            .select("day", high_share.alias("high_share"), base_share.alias("baseline_share"))
            .filter(F.col("high_share") > F.lit(factor) * F.col("baseline_share")))
