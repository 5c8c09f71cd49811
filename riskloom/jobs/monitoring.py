"""Jobs over the prediction log, topic offsets and dead letters: panels, alerts and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import common
from riskloom.jobs.common import AS_OF
from riskloom.ml import metrics
from riskloom.operators import alerts, analytics, monitoring, predictions
from riskloom.sources.tables import read_table


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def _offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_offsets")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return predictions.scored_set(_predictions(spark, root), common.effective_labels(spark, root))


def log_predictions_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """The prediction log compacted to the first successful prediction per transaction."""
    return predictions.first_predictions(_predictions(spark, root))


def probability_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each logged probability with its risk tier."""
    return monitoring.probability_tiers(_predictions(spark, root))


def prediction_rate(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per minute by tier and feature source."""
    return monitoring.prediction_rate(_predictions(spark, root))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Histogram-interpolated latency quantiles per five minutes."""
    return monitoring.latency_quantiles(_predictions(spark, root))


def current_model_version(spark: SparkSession, root: str) -> DataFrame:
    """The serving model version as a number."""
    return monitoring.current_model_version(_predictions(spark, root))


def cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Cached-feature share per five minutes with a status."""
    return monitoring.cache_hit_rate(_predictions(spark, root))


def total_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Number of successful predictions."""
    return monitoring.total_predictions(_predictions(spark, root))


def high_risk_rate(spark: SparkSession, root: str) -> DataFrame:
    """High-tier predictions per minute with a status."""
    return monitoring.high_risk_rate(_predictions(spark, root))


def risk_tier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Successful predictions per tier."""
    return monitoring.risk_tier_breakdown(_predictions(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative score distribution per five minutes."""
    return monitoring.score_histogram(_predictions(spark, root))


def message_rate(spark: SparkSession, root: str) -> DataFrame:
    """Messages per second per topic partition and minute."""
    return monitoring.message_rate(_offsets(spark, root))


def consumer_lag(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Lag per consumer group and topic with a status."""
    return monitoring.consumer_lag(_offsets(spark, root), read_table(spark, root, "consumer_commits"), as_of)


def dlq_depth(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Latest dead-letter offset per partition."""
    return monitoring.dlq_depth(_offsets(spark, root), as_of)


def active_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics and topic partitions reporting offsets."""
    return monitoring.active_topics(_offsets(spark, root))


def consumer_group_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Lag series per consumer group."""
    return monitoring.consumer_group_partitions(read_table(spark, root, "consumer_commits"))


def topic_offset_totals(spark: SparkSession, root: str, first="2026-03-01T01:00:00+00:00",
                        last=AS_OF) -> DataFrame:
    """Hourly total offset per topic."""
    return monitoring.topic_offset_totals(_offsets(spark, root), first, last)


def dlq_alert(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with dead letters."""
    return alerts.dlq_alert(read_table(spark, root, "dead_letters"))


def error_rate_alert(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with more than 1% failed requests."""
    return alerts.error_rate_alert(_predictions(spark, root))


def fraud_spike_alert(spark: SparkSession, root: str) -> DataFrame:
    """Days whose high-tier share doubles the previous week's."""
    return alerts.fraud_spike_alert(_predictions(spark, root))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based daily latency percentiles."""
    return analytics.approx_latency_percentiles(monitoring.successful(_predictions(spark, root)))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of logged scores against confirmed labels."""
    return metrics.roc_auc(_scored(spark, root))


def evaluation_report(spark: SparkSession, root: str, min_auc: float = 0.90) -> DataFrame:
    """AUC, precision, recall, size and verdict of the logged scores."""
    return metrics.evaluation_report(_scored(spark, root), min_auc)


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Fraud share per score band."""
    return metrics.score_calibration(_scored(spark, root))
