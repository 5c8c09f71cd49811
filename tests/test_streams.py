"""Streaming jobs give the batch result, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from riskloom.jobs import ml
from riskloom.operators.deadletters import replay_dead_letters
from riskloom.operators.monitoring import prediction_rate
from riskloom.operators.staging import enrich_transactions, stage_transactions
from riskloom.ml.scoring import payment_users
from riskloom.plans.training import ModelRegistry, score_new_payments
from riskloom.sources.schemas import MESSAGE_SCHEMA
from riskloom.sources.store import MartStore
from riskloom.sources.tables import load_merchant_dimension, read_table


def _same(a: DataFrame, b: DataFrame) -> None:
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_into_files(spark, df: DataFrame, folder: str, parts: int = 3) -> str:
    """Write ``df`` as ``parts`` files so a stream reads it in ``parts`` micro-batches."""
    df.repartition(parts).write.parquet(folder)
    return folder


def _messages(spark, bodies: list[tuple[bytes, int]], offset: int = 0):
    """Messages made up for a test: a framed body and its broker time in seconds."""
    rows = [(b"k", b"\0\0\0\0\1" + body, "t", 0, offset + i, dt.datetime.fromtimestamp(at, dt.timezone.utc))
            for i, (body, at) in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)


def test_message_schema_is_fixed():
    assert [f.name for f in MESSAGE_SCHEMA.fields] == ["key", "value", "topic", "partition", "offset", "timestamp"]


def test_scores_are_logged_once_with_the_promoted_model(spark, small_root, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    first = ml.score_payments_batch(spark, small_root, "1", registry=registry).count()
    registry.save(registry.load("1"), "2")
    registry.promote("2", 1.0)
    again = ml.score_payments_batch(spark, small_root, registry=registry)
    assert {r[0] for r in again.select("model_version").distinct().collect()} == {"2"}
    log = MartStore(spark, registry.root).table("prediction_log").read()
    assert log.count() == first and log.where("model_version = '1'").count() == first


def test_weekly_cycles_keep_earlier_predictions(spark, small_root, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    log = ml.retrain_and_score_weekly(spark, small_root, registry=registry)
    landed = read_table(spark, small_root, "landed_payments").where("transaction_id IS NOT NULL AND user_id IS NOT NULL")
    early = landed.where("loaded_at <= TIMESTAMP '2026-03-24 00:00:00Z'").select("transaction_id").distinct()
    assert log.count() == landed.where("loaded_at <= TIMESTAMP '2026-03-31 00:00:00Z'").select("transaction_id").distinct().count()
    _same(log.where("model_version = '1'").select("transaction_id"), early)
    assert registry.promoted_version() == "2"
    table = MartStore(spark, registry.root).table("prediction_log")
    again = score_new_payments(landed.where("loaded_at <= TIMESTAMP '2026-03-31 00:00:00Z'"), read_table(spark, small_root, "feature_cache"),
                               registry, table, "2026-03-31")
    assert again.count() == log.count()


def test_backtest_sees_no_future(spark, small_root, tmp_path):
    rows = ml.backtest_fraud_model(spark, small_root)
    cut = dt.date(2026, 3, 22)
    assert all((r["event_date"] >= cut) == (r["split"] == "test") and 0 <= r["fraud_probability"] <= 1 for r in rows.collect())
    for name in ("merchants", "fraud_labels"):
        read_table(spark, small_root, name).write.parquet(f"{tmp_path}/{name}.parquet")
    read_table(spark, small_root, "landed_payments").where("event_time < 1774310400000").write.parquet(f"{tmp_path}/landed_payments.parquet")
    shorter = ml.backtest_fraud_model(spark, str(tmp_path))  # without payments from 24 March on
    columns = ["transaction_id", "split", "features", "is_fraud"]
    _same(shorter.select(*columns), rows.where("event_date < '2026-03-24'").select(*columns))
