"""Results of jobs that no reference SQL covers, against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.jobs import marts, ml, monitoring, plans
from riskloom.jobs.common import AS_OF
from riskloom.ml import metrics
from riskloom.operators.monitoring import message_rate, with_neighbour
from riskloom.plans.layers import LAYER_VIEWS
from riskloom.sources.tables import load_merchants_csv, read_table

UTC = dt.timezone.utc


def test_crowded_scores_spread_over_the_ranges(spark):
    draw = np.random.default_rng(0)
    scores = np.concatenate([draw.random(18_000) / 100, draw.random(2_000)])
    labels = draw.random(20_000) < 0.2 + 0.5 * scores
    df = spark.createDataFrame(list(zip(scores.tolist(), labels.astype(int).tolist(), strict=True)), "score double, label int")
    per_score = df.select(F.col("score").alias("_s"))
    sizes = [r["count"] for r in per_score.groupBy(metrics.score_range(per_score)).count().collect()]
    assert len(sizes) > metrics.SCORE_RANGES / 2 and max(sizes) < 2 * np.mean(sizes)
    ranks = np.argsort(np.argsort(scores)) + 1
    expected = (ranks[labels].sum() - labels.sum() * (labels.sum() + 1) / 2) / (labels.sum() * (~labels).sum())
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(expected)
    assert metrics.roc_auc(df.limit(0)).first()["auc"] is None


def test_neighbours_cross_days(spark):
    draw = np.random.default_rng(1)
    rows = [("t", int(p), dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=int(m)), n)
            for n, (p, m) in enumerate({(int(draw.integers(3)), int(draw.integers(0, 20_000))) for _ in range(100)})]
    df = spark.createDataFrame(rows, "topic string, partition int, sampled_at timestamp, current_offset long")
    series = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[2]):
        series[row[1]].append(row[3])
    for later in (False, True):
        found = with_neighbour(df, ["topic", "partition"], ["current_offset"], later).select("current_offset", "neighbour.current_offset").collect()
        want = {}
        for values in series.values():
            order = values[::-1] if later else values
            want |= dict(zip(order, [None, *order[:-1]], strict=True))
        assert dict(map(tuple, found)) == want
    assert message_rate(df).agg(F.sum("messages")).first()[0] == sum(
        b - a if b >= a else b for s in series.values() for a, b in zip(s, s[1:]))


def test_merchants_from_csv(spark, small_root, tmp_path):
    merchants = marts.load_merchant_dimension(spark, small_root)
    merchants.coalesce(1).write.option("header", True).csv(str(tmp_path / "merchants"))
    found = load_merchants_csv(spark, str(tmp_path / "merchants"))
    assert found.schema == merchants.schema
    trimmed = lambda df: sorted(str([(v or "").strip() for v in r]) for r in df.collect())
    assert trimmed(found) == trimmed(merchants)
    merchants.union(merchants.limit(1)).coalesce(1).write.option("header", True).csv(str(tmp_path / "twice"))
    with pytest.raises(ValueError, match="repeats"):
        load_merchants_csv(spark, str(tmp_path / "twice"))


def test_layer_views_hold_their_relations(spark, small_root):
    counts = {r["relation"]: r["row_count"] for r in plans.register_layer_views(spark, small_root).collect()}
    assert set(counts) == set(LAYER_VIEWS)
    for relation, job in {"stg_transactions": marts.stage_transactions, "int_user_velocity": marts.user_velocity,
                          "mart_hourly_metrics": marts.hourly_metrics, "mart_user_risk_profiles": marts.user_risk_profiles}.items():
        view, want = spark.table(LAYER_VIEWS[relation]), job(spark, small_root)
        assert counts[relation] == want.count()
        assert view.select(*want.columns).exceptAll(want).count() == 0


def test_approximate_percentiles_are_close(spark, small_root):
    latencies = defaultdict(list)
    for r in read_table(spark, small_root, "predictions").where("status_code = 200 AND fraud_probability IS NOT NULL").collect():
        latencies[r["predicted_at"].astimezone(UTC).date()].append(r["latency_ms"])
    found = monitoring.approx_latency_percentiles(spark, small_root)
    day, *columns = [c for c in found.columns if c in ("day", "date", "prediction_date") or c.startswith("p")]
    rows = {r[day]: [r[c] for c in columns] for r in found.collect()}
    assert rows.keys() == latencies.keys()
    for date, values in rows.items():
        for value, share in zip(values, (0.5, 0.95, 0.99), strict=True):
            ordered = sorted(latencies[date])
            near = [ordered[min(len(ordered) - 1, max(0, round(len(ordered) * (share + d)) + step))] for d, step in ((-0.02, -1), (0.02, 1))]
            assert near[0] <= value <= near[1]


@pytest.mark.parametrize("job", [ml.train_fraud_model, ml.train_on_confirmed_labels])
def test_training_report_matches_its_model(spark, small_root, tmp_path, job):
    registry = ml.ModelRegistry(spark, str(tmp_path))
    report = job(spark, small_root, registry=registry).first()
    rows = ml._heuristic_rows(spark, small_root) if job is ml.train_fraud_model else ml._confirmed_rows(spark, small_root, AS_OF)
    assert report["train_rows"] + report["test_rows"] == rows.count()
    split = ml.training.stratified_split(rows).where("is_test").select("user_id")
    scored = ml.training.class1_probability(registry.load("1"), rows.join(split, "user_id")).select("probability_1", "label").collect()
    assert report["test_rows"] == len(scored)
    pairs = [(a > b) + (a == b) / 2 for a, x in scored if x == 1 for b, y in scored if y != 1]
    assert report["auc"] == (pytest.approx(np.mean(pairs)) if pairs else None)
    assert report["promote"] == (report["auc"] is not None and report["auc"] >= 0.9) == (registry.promoted_version() == "1")
