"""Jobs of the data tests: each returns the offending rows, or the report of all 13."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import common
from riskloom.jobs.common import AS_OF
from riskloom.jobs.marts import hourly_metrics_frame
from riskloom.operators import quality
from riskloom.sources.tables import read_table


def check_not_null_fields(spark: SparkSession, root: str) -> DataFrame:
    """(row, column) pairs breaking the not-null tests on landed and staged payments."""
    cols = ["transaction_id", "user_id", "amount", "event_time", "loaded_at"]
    return quality.not_null_failures(read_table(spark, root, "landed_payments", cols))


def check_unique_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Staged ids seen more than once."""
    return quality.duplicate_ids(common.staged(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged currency and device-type values outside their lists."""
    return quality.unaccepted_values(common.staged(spark, root))


def check_fraud_rate(spark: SparkSession, root: str, limit: float = 0.5) -> DataFrame:
    """Hours with a fraud rate above ``limit``."""
    return quality.high_fraud_hours(hourly_metrics_frame(spark, root), limit)


def check_future_events(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Staged payments dated more than one hour after ``as_of``."""
    return quality.future_events(common.staged(spark, root), as_of)


def check_bronze_freshness(spark: SparkSession, root: str, as_of=AS_OF, max_age: float = 300) -> DataFrame:
    """Whether landed payments are fresh enough to refresh the marts."""
    return quality.freshness(read_table(spark, root, "landed_payments", ["loaded_at"]), as_of, max_age)


def quality_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Failure count and verdict of all 13 data tests."""
    landed = read_table(spark, root, "landed_payments")
    return quality.quality_report(landed, common.staged(spark, root), hourly_metrics_frame(spark, root), as_of)
