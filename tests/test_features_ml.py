"""Feature payloads, lookups, vectors, labels, split, weights, AUC and the model."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from riskloom.jobs import ml as jobs
from riskloom.ml import metrics, training
from riskloom.operators import features as feat
from riskloom.plans.training import ModelRegistry, train_and_evaluate
from riskloom.sources.schemas import FEATURE_NAMES
from riskloom.sources.tables import read_table

# Collected timestamps are naive UTC values (the test session runs in UTC).
AS_OF = dt.datetime(2026, 3, 31)


def _payload_values(payload):
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return False, None
    vals = []
    for n in FEATURE_NAMES:
        v = obj.get(n)
        vals.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0.0)
    return True, vals


def test_parse_payloads_matches_python(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        rows = read_table(spark, root, "feature_cache").collect()
        got = jobs.parse_feature_payloads(spark, root).collect()
        assert len(rows) == len(got)
        want = sorted((r["cache_key"], str(r["written_at"]), _payload_values(r["payload"])[0]) for r in rows)
        have = sorted((r["cache_key"], str(r["written_at"]), r["parsed"]) for r in got)
        assert want == have


def test_lookup_matches_python(spark, odd_root):
    cache = read_table(spark, odd_root, "feature_cache").collect()
    users = {r["user_id"] for r in read_table(spark, odd_root, "landed_payments").collect()
             if r["user_id"] is not None}
    entries = {}
    for r in cache:
        if r["written_at"] > AS_OF:
            continue
        best = entries.get(r["cache_key"])
        rank = (r["written_at"], r["payload"] is not None, r["payload"] or "")
        if best is None or rank > best[0]:
            entries[r["cache_key"]] = (rank, r)
    got = {r["user_id"]: r for r in jobs.lookup_user_features(spark, odd_root).collect()}
    assert set(got) == users
    for user in users:
        entry = entries.get("user_features:" + user)
        live = False
        if entry is not None:
            r = entry[1]
            ok, vals = _payload_values(r["payload"])
            live = ok and r["written_at"] + dt.timedelta(seconds=r["ttl_seconds"]) > AS_OF
        row = got[user]
        if live:
            assert row["feature_source"] == "cache"
            assert [row[n] for n in FEATURE_NAMES] == pytest.approx(vals)
        else:
            assert row["feature_source"] == "fallback"
            assert [row[n] for n in FEATURE_NAMES] == [0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0]


def test_snapshot_parses_back(spark, small_root):
    snap = jobs.feature_snapshot(spark, small_root)
    mart = jobs.feature_vectors(spark, small_root)
    assert snap.count() == mart.count() == snap.select("cache_key").distinct().count()
    parsed = feat.parse_feature_payloads(snap.withColumn("ttl_seconds", F.lit(86400)))
    assert parsed.filter(~F.col("parsed")).count() == 0
    row = snap.first()
    assert (row["expires_at"] - row["written_at"]).total_seconds() == 86400
    assert set(json.loads(row["payload"])) == set(FEATURE_NAMES)


def test_vector_unit_cases(spark):
    # Made-up feature rows for the vector rules: counts, NULL stddev and all-NULL rows.
    rows = [("a", 10, 200.0, 50.0, 500.0, 2, 1, 4, 1), ("b", 10, 200.0, 50.0, 500.0, 2, 1, 1, 3),
            ("c", 0, 0.0, None, 0.0, 0, 0, 0, 0), ("d", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "user_id string, " + ", ".join(
        f"{n} {'long' if 'count' in n or 'unique' in n else 'double'}" for n in FEATURE_NAMES))
    got = {r["user_id"]: r["features"] for r in feat.feature_vectors(df).collect()}
    assert got["a"][6] == pytest.approx(0.4) and got["b"][7] == pytest.approx(0.3)
    assert got["c"][2] == 0.0 and all(not math.isnan(x) for x in got["c"])
    assert got["d"] == [0.0] * 8


def _h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_labels_split_and_weights_match_python(spark, small_root):
    vectors = {r["user_id"]: r["features"] for r in jobs.feature_vectors(spark, small_root).collect()}
    labels = {r["user_id"]: r["label"] for r in jobs.heuristic_fraud_labels(spark, small_root).collect()}
    for user, f in vectors.items():
        score = (0.3 if f[4] > 3 else 0) + (0.4 if f[6] > 0.5 else 0) + (0.3 if f[7] > 0.3 else 0)
        p = min(max(0.4 * score, 0.0), 1.0)
        assert labels[user] == int(_h(f"42:label:{user}") / 2 ** 32 < p)
    split = {r["user_id"]: r["is_test"] for r in jobs.stratified_split(spark, small_root).collect()}
    for label in set(labels.values()):
        members = sorted((u for u in labels if labels[u] == label), key=lambda u: (_h(f"42:split:{u}"), u))
        n_test = math.ceil(0.2 * len(members))
        assert [split[u] for u in members] == [True] * n_test + [False] * (len(members) - n_test)
    weights = jobs.class_weights(spark, small_root).collect()
    train = [u for u in split if not split[u]]
    sizes = {c: sum(1 for u in train if labels[u] == c) for c in set(labels[u] for u in train)}
    for r in weights:
        assert r["weight"] == pytest.approx(len(train) / (len(sizes) * sizes[r["label"]]))


def test_auc_matches_pairwise_count(spark):
    # Made-up scores with ties across and within classes.
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.5, 1), (0.5, 0), (0.1, 0), (0.1, 1), (1.0, 1), (0.0, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = metrics.evaluation_report(df).first()
    assert got["auc"] == pytest.approx(u / (len(pos) * len(neg)))
    tp = sum(1 for s, y in rows if y == 1 and s > 0.5)
    assert got["precision"] == pytest.approx(tp / sum(1 for s, _ in rows if s > 0.5))
    assert got["recall"] == pytest.approx(tp / len(pos))
    one_class = spark.createDataFrame([(0.3, 1)], "score double, label int")
    assert metrics.roc_auc(one_class).first()["auc"] is None


def test_model_learns_separable_labels_and_round_trips(spark, small_root, tmp_path):
    vectors = jobs.feature_vectors(spark, small_root)
    rows = vectors.withColumn("label", (F.col("features")[0] > 20).cast("int"))
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    params = training.ForestParams(num_trees=20)
    report, model = train_and_evaluate(rows, registry, "7", params=params)
    first = report.first()
    assert first["auc"] >= 0.9 and first["promote"]
    assert registry.promoted_version() == "7"
    again = registry.load("7")
    a = training.class1_probability(model, rows).select("user_id", "probability_1")
    b = training.class1_probability(again, rows).select("user_id", "probability_1")
    assert a.exceptAll(b).count() == 0


def test_empty_training_set_fails(spark, small_root):
    vectors = jobs.feature_vectors(spark, small_root).limit(0)
    with pytest.raises(ValueError):
        training.training_set(vectors, training.heuristic_labels(vectors))


def test_forest_is_fitted_in_no_more_tasks_than_its_rows_need(spark):
    half = F.col("id") % 2
    rows = spark.range(0, 400, 1, 97).select(F.array(*[half.cast("double")] * 8).alias("features"), half.cast("int").alias("label"),
                                            F.lit(1.0).alias("weight")).persist()
    rows.count()
    context = spark.sparkContext
    context.setJobGroup("fit", "fit a small forest")
    try:
        model = training.fit_forest(rows, training.ForestParams(num_trees=3, max_depth=2))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("fit") for s in tracker.getJobInfo(j).stageIds]
    fitting = [s.numTasks for s in stages if s and "RandomForest" in s.name]
    assert fitting and max(fitting) <= 2 * context.defaultParallelism
    assert training.class1_probability(model, rows).where((F.col("probability_1") > 0.5) != (F.col("label") == 1)).isEmpty()


def test_training_computes_its_rows_twice_at_most(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def label(n):
        computed.add(1)
        return n % 2

    half = F.udf(label, "int").asNondeterministic()(F.col("id"))
    rows = spark.range(0, 200, 1, 2).select(F.col("id").cast("string").alias("user_id"), half.alias("label")).withColumn(
        "features", F.array(*[F.col("label").cast("double")] * 8))
    report, _ = train_and_evaluate(rows, ModelRegistry(spark, str(tmp_path)), params=training.ForestParams(num_trees=3, max_depth=2))
    assert report.select("train_rows", "test_rows").first()[:] == (160, 40)
    assert computed.value <= 2 * 200
