"""Jobs that run multi-step plans: the scheduled refresh and the layer views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import as_timestamp
from riskloom.jobs.common import AS_OF
from riskloom.jobs.marts import user_risk_profiles
from riskloom.operators.marts import RISK_PROFILE_COLUMNS
from riskloom.plans import layers, refresh
from riskloom.plans.hours import refresh_hours
from riskloom.session import run_dir
from riskloom.sources.store import MartStore
from riskloom.sources.tables import read_table


def refresh_risk_marts(spark: SparkSession, root: str, as_of=AS_OF, store: MartStore | None = None) -> DataFrame:
    """Run the scheduled refresh into a store (a new one by default) and return the risk mart."""
    store = store or MartStore(spark, run_dir(spark, "refresh"))
    result = refresh.refresh_risk_marts(
        spark, read_table(spark, root, "landed_payments"), read_table(spark, root, "merchants"),
        read_table(spark, root, "fraud_labels"), store, as_of)
    if result.risk_profiles is None:
        return store.table("user_risk_profiles").read() if store.table("user_risk_profiles").exists() \
            else spark.createDataFrame([], _profile_schema(spark, root))
    return result.risk_profiles.select(*RISK_PROFILE_COLUMNS)


def refresh_changed_hours(spark: SparkSession, root: str, first="2026-03-30T22:00:00+00:00", last=AS_OF, minutes: int = 15,
                          store: MartStore | None = None) -> DataFrame:
    """Refresh the hourly metrics every ``minutes`` from ``first`` to ``last``, each time only the hours with news."""
    store = store or MartStore(spark, run_dir(spark, "hours"))
    tables = [read_table(spark, root, name) for name in ("landed_payments", "merchants", "fraud_labels")]
    at, last = as_timestamp(first), as_timestamp(last)
    while at <= last:
        refresh_hours(*tables, store, at)
        at += dt.timedelta(minutes=minutes)
    return store.table("hourly_metrics").read()


def _profile_schema(spark: SparkSession, root: str):
    return user_risk_profiles(spark, root).schema


def register_layer_views(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Register the silver and gold views and list them with their row counts (counted by SQL)."""
    views = layers.register_layers(
        spark, read_table(spark, root, "landed_payments"), read_table(spark, root, "merchants"),
        read_table(spark, root, "fraud_labels"), as_of)
    parts = [spark.sql(f"SELECT '{relation}' AS relation, '{view}' AS view_name, "
                       f"'{view.split('_')[0]}' AS layer, count(*) AS row_count FROM {view}")
             for relation, view in views.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("layer", "view_name", "relation", F.col("row_count").cast("long"))
