"""Jobs of the silver and gold layers: staging, enrichment, velocity and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import common
from riskloom.jobs.common import AS_OF, PREVIOUS_REFRESH
from riskloom.operators import analytics, marts, velocity
from riskloom.operators.labels import fraud_ids
from riskloom.operators.staging import recent_transactions as recent
from riskloom.session import run_dir
from riskloom.sources.store import MartStore, StoredTable
from riskloom.sources.tables import load_merchant_dimension as validate_merchants
from riskloom.sources.tables import read_table


def load_merchant_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The merchant dimension, after rejecting NULL or repeated ids."""
    return validate_merchants(read_table(spark, root, "merchants"))


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised payments with an id and a positive finite amount."""
    return common.staged(spark, root)


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments with merchant and amount tiers."""
    return common.enriched(spark, root)


def recent_transactions(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Enriched payments in the trailing ``days`` up to ``as_of``."""
    return recent(common.enriched(spark, root), as_of, days)


def user_velocity(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per-user 30-day velocity features."""
    return velocity.user_velocity(common.enriched(spark, root), as_of, days)


def fraud_features_mart(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30,
                        store: MartStore | None = None) -> DataFrame:
    """Build the feature mart and store it keyed by user_id.

    On an existing store, only users changed since the stored refresh are
    recomputed and merged; a new store gets the full mart.
    """
    store = store or MartStore(spark, run_dir(spark, "marts"))
    table = store.table("fraud_features")
    features = common.feature_mart(spark, root, as_of, days)
    if table.exists():
        features = marts.changed_since(features, table.read())
    return table.upsert(features)


def changed_users_since(spark: SparkSession, root: str, as_of=AS_OF,
                        previous=PREVIOUS_REFRESH) -> DataFrame:
    """Velocity rows of users with a payment after the previous refresh."""
    enriched = common.enriched(spark, root)
    before = marts.fraud_features(enriched, previous)
    return marts.changed_since(velocity.user_velocity(enriched, as_of), before)


def _stored_mart_and_slice(spark: SparkSession, root: str, as_of, previous,
                           query=lambda features: features) -> tuple[StoredTable, DataFrame]:
    """The mart of the ``previous`` refresh, stored as ``query`` shapes it, and the changed users' new rows.

    The slice is filtered by the refresh time read back from the stored mart.
    """
    enriched = common.enriched(spark, root)
    table = MartStore(spark, run_dir(spark, "marts")).table("fraud_features")
    before = table.create(query(marts.fraud_features(enriched, previous)))
    changed = marts.changed_since(marts.fraud_features(enriched, as_of), before)
    return table, changed


def upsert_mart_rows(spark: SparkSession, root: str, as_of=AS_OF,
                     previous=PREVIOUS_REFRESH) -> DataFrame:
    """Merge the refreshed slice into the stored mart by user_id, through the store."""
    table, changed = _stored_mart_and_slice(spark, root, as_of, previous)
    return table.upsert(changed)


def append_mart_rows(spark: SparkSession, root: str, as_of=AS_OF,
                     previous=PREVIOUS_REFRESH) -> DataFrame:
    """Add the refreshed slice to the stored mart by plain append."""
    table, changed = _stored_mart_and_slice(spark, root, as_of, previous)
    return table.append(changed)


def sync_mart_columns(spark: SparkSession, root: str, as_of=AS_OF,
                      previous=PREVIOUS_REFRESH) -> DataFrame:
    """Align the stored risk mart with the feature query's columns, then merge the slice."""
    table, changed = _stored_mart_and_slice(spark, root, as_of, previous, marts.user_risk_profiles)
    return table.upsert(changed)


def hourly_metrics_frame(spark: SparkSession, root: str) -> DataFrame:
    return marts.hourly_metrics(common.enriched(spark, root), fraud_ids(common.effective_labels(spark, root)))


def hourly_metrics(spark: SparkSession, root: str, store: MartStore | None = None) -> DataFrame:
    """Hourly metrics over all history, stored keyed by hour_bucket."""
    store = store or MartStore(spark, run_dir(spark, "marts"))
    return store.table("hourly_metrics").upsert(hourly_metrics_frame(spark, root))


def latest_hours(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """The newest ``n`` hourly rows with their position."""
    return marts.latest_hours(hourly_metrics_frame(spark, root), n)


def _profiles(spark: SparkSession, root: str, ratio: str = "real", as_of=AS_OF) -> DataFrame:
    return marts.user_risk_profiles(common.feature_mart(spark, root, as_of), ratio)


def user_risk_profiles(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Risk tier per user with the real international ratio."""
    return _profiles(spark, root, "real", as_of)


def user_risk_profiles_integer_ratio(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Risk tier per user with the whole-number ratio (1 only when all payments are international)."""
    return _profiles(spark, root, "integer", as_of)


def rolling_user_amounts(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Per payment, the user's count and amount over the trailing day."""
    return velocity.rolling_user_amounts(common.enriched(spark, root), days)


def payment_time_features(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per payment, its user's velocity features at that moment."""
    return velocity.payment_time_features(common.staged(spark, root), days)


def daily_feature_backfill(spark: SparkSession, root: str, first_date="2026-03-02",
                           last_date="2026-03-31", days: int = 30) -> DataFrame:
    """Point-in-time velocity for every as-of midnight of the month."""
    return velocity.daily_velocity_backfill(common.enriched(spark, root), first_date, last_date, days)


def transaction_overview(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, amount and international share from the hourly metrics."""
    return analytics.transaction_overview(hourly_metrics_frame(spark, root))


def fraud_analytics_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Users and activity per rule-based risk tier."""
    return analytics.fraud_analytics_by_tier(_profiles(spark, root))


def risk_feed(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The most recently active high-risk users, newest first."""
    return analytics.risk_feed(_profiles(spark, root), n)
