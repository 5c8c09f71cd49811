"""The scheduled refresh from landed payments to marts and the online snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import marts, quality
from riskloom.operators.features import feature_snapshot
from riskloom.operators.staging import enrich_transactions, stage_transactions
from riskloom.plans.hours import refresh_hours
from riskloom.sources.store import MartStore
from riskloom.sources.tables import load_merchant_dimension


@dataclass
class RefreshResult:
    status: str
    published: bool
    report: list | None
    risk_profiles: DataFrame | None


def refresh_risk_marts(spark: SparkSession, landed: DataFrame, merchants: DataFrame, labels: DataFrame,
                       store: MartStore, as_of, days: int = 30, max_age: float = 300) -> RefreshResult:
    """Run one refresh into ``store``.

    Steps: freshness check (stop when empty or stale), merchant dimension,
    staging and enrichment, feature mart upsert by user (only users changed
    since the stored refresh), the hours with new payments or labels, risk profile
    upsert by user, the 13 data tests, and the online snapshot, which is
    published only when every test passes. Running it again on the same
    input leaves every stored table unchanged.
    """
    fresh = quality.freshness(landed, as_of, max_age).first()
    if fresh["status"] != "fresh":
        return RefreshResult(fresh["status"], False, None, None)
    dim = load_merchant_dimension(merchants)
    staged = stage_transactions(landed)
    enriched = enrich_transactions(staged, dim)
    features_table = store.table("fraud_features")
    features = marts.fraud_features(enriched, as_of, days)
    if features_table.exists():
        features = marts.changed_since(features, features_table.read())
    stored_features = features_table.upsert(features)
    hourly = refresh_hours(landed, dim, labels, store)
    profiles = store.table("user_risk_profiles").upsert(marts.user_risk_profiles(stored_features))
    report = quality.quality_report(landed, staged, hourly, as_of).collect()
    publish = all(r["verdict"] == "pass" for r in report)
    if publish:
        store.table("feature_snapshot").upsert(feature_snapshot(stored_features, as_of))
    return RefreshResult("fresh", publish, report, profiles)
