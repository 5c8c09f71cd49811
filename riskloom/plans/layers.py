"""Silver and gold relations as temporary views for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import marts, velocity
from riskloom.operators.labels import effective_fraud_labels, fraud_ids
from riskloom.operators.staging import enrich_transactions, stage_transactions

# View name per relation: staging and intermediate models are silver, marts gold.
LAYER_VIEWS = {
    "stg_transactions": "silver_stg_transactions",
    "int_transactions_enriched": "silver_int_transactions_enriched",
    "int_user_velocity": "silver_int_user_velocity",
    "mart_fraud_features": "gold_mart_fraud_features",
    "mart_hourly_metrics": "gold_mart_hourly_metrics",
    "mart_user_risk_profiles": "gold_mart_user_risk_profiles",
}


def register_layers(spark: SparkSession, landed: DataFrame, merchants: DataFrame, labels: DataFrame,
                    as_of, days: int = 30) -> dict[str, str]:
    """Create or replace one temporary view per relation; returns relation to view name.

    The views are lazy plans, so a query over one of them reads only what it needs.
    """
    staged = stage_transactions(landed)
    enriched = enrich_transactions(staged, merchants)
    features = marts.fraud_features(enriched, as_of, days)
    frames = {
        "stg_transactions": staged,
        "int_transactions_enriched": enriched,
        "int_user_velocity": velocity.user_velocity(enriched, as_of, days),
        "mart_fraud_features": features,
        "mart_hourly_metrics": marts.hourly_metrics(enriched, fraud_ids(effective_fraud_labels(labels))),
        "mart_user_risk_profiles": marts.user_risk_profiles(features),
    }
    for relation, frame in frames.items():
        frame.createOrReplaceTempView(LAYER_VIEWS[relation])
    return dict(LAYER_VIEWS)
