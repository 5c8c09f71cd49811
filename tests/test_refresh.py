"""The scheduled refresh: when it stops, when it publishes, and that repeating it changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.common import AS_OF
from riskloom.plans.refresh import refresh_risk_marts
from riskloom.plans.hours import refresh_hours
from riskloom.sources.store import MartStore

TABLES = ["fraud_features", "hourly_metrics", "user_risk_profiles", "feature_snapshot"]


@pytest.fixture(scope="module")
def clean(spark, small_root, tmp_path_factory):
    """Landed payments that pass every data test."""
    path = str(tmp_path_factory.mktemp("clean") / "landed")
    (spark.read.parquet(f"{small_root}/landed_payments.parquet")
     .where("user_id IS NOT NULL AND amount > 0 AND amount < 1e9 AND transaction_id IS NOT NULL")
     .where("upper(currency) IN ('USD', 'NGN', 'GBP', 'EUR') AND device_type IN ('mobile', 'web', 'atm', 'pos')")
     .where(F.col("event_time").between(1, F.unix_millis(F.lit(AS_OF).cast("timestamp"))))
     .dropDuplicates(["transaction_id"]).write.parquet(path))
    return spark.read.parquet(path)


def refresh(spark, root, landed, store, as_of=AS_OF):
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    return refresh_risk_marts(spark, landed, read("merchants"), read("fraud_labels").limit(0), store, as_of, max_age=86_400)


def contents(spark, store):
    return {t: sorted(map(str, store.table(t).read().collect())) for t in TABLES}


def test_stale_input_writes_nothing(spark, small_root, clean, tmp_path):
    store = MartStore(spark, str(tmp_path))
    result = refresh(spark, small_root, clean, store, "2026-04-09T00:00:00+00:00")
    assert (result.status, result.published) == ("stale", False)
    assert not any(store.table(t).exists() for t in TABLES)


def test_clean_input_publishes_and_repeats(spark, small_root, clean, tmp_path):
    store = MartStore(spark, str(tmp_path))
    result = refresh(spark, small_root, clean, store)
    assert result.published, result.report
    first = contents(spark, store)
    assert all(first.values())
    assert refresh(spark, small_root, clean, store).published
    assert contents(spark, store) == first


def test_failed_data_test_blocks_publication(spark, small_root, clean, tmp_path):
    store = MartStore(spark, str(tmp_path))
    one = clean.orderBy("transaction_id").limit(1)
    result = refresh(spark, small_root, clean.union(one), store)
    assert [r["assertion"] for r in result.report if r["verdict"] == "fail"] == ["unique_staged_transaction_id"]
    assert not result.published and not store.table("feature_snapshot").exists()


def test_one_new_payment_renews_one_hour(spark, small_root, clean, tmp_path):
    read = lambda name: spark.read.parquet(f"{small_root}/{name}.parquet")
    store, labels = MartStore(spark, str(tmp_path)), read("fraud_labels").where("labeled_at <= '2026-03-30 12:00:00Z'")
    refresh_hours(clean, read("merchants"), labels, store, "2026-03-30T12:00:00")
    before = {r["hour_bucket"]: r for r in store.table("hourly_metrics").read().collect()}
    one = clean.where("loaded_at <= '2026-03-20 00:00:00Z'").orderBy("transaction_id").limit(1).withColumn("loaded_at", F.lit("2026-03-30T12:10:00Z").cast("timestamp"))
    landed = clean.where("loaded_at <= '2026-03-30 12:00:00Z'").union(one)
    for at in ("12:15", "12:30"):  # the second refresh has no news
        refresh_hours(landed, read("merchants"), labels, store, f"2026-03-30T{at}:00")
        after = {r["hour_bucket"]: r for r in store.table("hourly_metrics").read().collect()}
        (hour,) = [h for h in after if after[h] != before[h]]
        assert after[hour]["tx_count"] == before[hour]["tx_count"] + 1 and after[hour]["refreshed_at"].minute == 15
