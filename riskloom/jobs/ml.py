"""Jobs of the feature store and the fraud model: snapshot, lookup, labels, training and scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import as_timestamp, ts_lit
from riskloom.jobs import common
from riskloom.jobs.common import AS_OF
from riskloom.ml import scoring, training
from riskloom.operators import features as feat
from riskloom.operators.labels import effective_fraud_labels, user_outcomes
from riskloom.operators.marts import fraud_features
from riskloom.operators.staging import enrich_transactions, stage_transactions
from riskloom.operators.velocity import daily_velocity_backfill
from riskloom.plans.training import ModelRegistry, backtest, score_new_payments, train_and_evaluate
from riskloom.session import run_dir
from riskloom.sources.bronze import bronze_as_of, first_landing
from riskloom.sources.schemas import FEATURE_NAMES
from riskloom.sources.store import MartStore
from riskloom.sources.tables import read_table, write_once


def _vectors(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return feat.feature_vectors(common.feature_mart(spark, root, as_of))


def feature_snapshot(spark: SparkSession, root: str, as_of=AS_OF, ttl: int = feat.DEFAULT_TTL_SECONDS,
                     store: MartStore | None = None) -> DataFrame:
    """The online snapshot of the feature mart, stored keyed by cache key."""
    store = store or MartStore(spark, run_dir(spark, "snapshots"))
    snapshot = feat.feature_snapshot(common.feature_mart(spark, root, as_of), as_of, ttl)
    return store.table("feature_snapshot").upsert(snapshot)


def parse_feature_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Cached payloads parsed into eight numbers."""
    return feat.parse_feature_payloads(read_table(spark, root, "feature_cache"))


def _payment_users(spark: SparkSession, root: str) -> DataFrame:
    landed = read_table(spark, root, "landed_payments", ["user_id"])
    return landed.filter(F.col("user_id").isNotNull()).distinct()


def lookup_user_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each paying user's online features at ``as_of``, or the fallback values."""
    cache = read_table(spark, root, "feature_cache")
    return feat.lookup_features(_payment_users(spark, root), cache, as_of)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The model's eight-number vector per user of the feature mart."""
    return _vectors(spark, root)


def heuristic_fraud_labels(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Stand-in fraud labels per user."""
    return training.heuristic_labels(_vectors(spark, root), seed)


def _kept(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` stored once: a training run reads them many times."""
    return write_once(rows, run_dir(rows.sparkSession, purpose))


def _heuristic_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    vectors = _kept(_vectors(spark, root), "vectors")
    return training.training_set(vectors, training.heuristic_labels(vectors, seed))


def _confirmed_rows(spark: SparkSession, root: str, as_of=AS_OF, known_by=None) -> DataFrame:
    """Users with confirmed outcomes; ``known_by`` leaves out what was loaded or labelled later."""
    landed, labels = common.landed(spark, root), read_table(spark, root, "fraud_labels")
    if known_by is not None:
        landed, labels = bronze_as_of(landed, known_by), labels.where(F.col("labeled_at") <= ts_lit(known_by))
    staged = stage_transactions(landed)
    features = fraud_features(enrich_transactions(staged, common.merchants(spark, root)), as_of)
    vectors = _kept(feat.feature_vectors(features), "vectors")
    outcomes = user_outcomes(staged, effective_fraud_labels(labels))
    return training.training_set(vectors, outcomes.withColumnRenamed("is_fraud", "label"))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Feature vector and stand-in label per user; fails when empty."""
    return _heuristic_rows(spark, root)


def stratified_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Reproducible 80/20 split of the training rows per class."""
    return training.stratified_split(_heuristic_rows(spark, root), test, seed)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the train rows."""
    return training.class_weights(training.stratified_split(_heuristic_rows(spark, root)))


def train_fraud_model(spark: SparkSession, root: str, version: str = "1",
                      registry: ModelRegistry | None = None) -> DataFrame:
    """Fit, evaluate, save and (above the AUC gate) promote the model on stand-in labels."""
    registry = registry or ModelRegistry(spark, run_dir(spark, "models"))
    report, _ = train_and_evaluate(_heuristic_rows(spark, root), registry, version)
    return report


def train_on_confirmed_labels(spark: SparkSession, root: str, version: str = "1",
                              registry: ModelRegistry | None = None) -> DataFrame:
    """The same training on users labelled by confirmed fraud outcomes."""
    registry = registry or ModelRegistry(spark, run_dir(spark, "models"))
    report, _ = train_and_evaluate(_confirmed_rows(spark, root), registry, version)
    return report


def score_payments_batch(spark: SparkSession, root: str, version: str = "1", as_of=AS_OF,
                         registry: ModelRegistry | None = None) -> DataFrame:
    """Score every payment with the promoted model and log the predictions, first write winning.

    The log stays beside the models of ``registry``. Without a promoted model,
    ``version`` is trained first.
    """
    registry = registry or ModelRegistry(spark, run_dir(spark, "models"))
    if promoted := registry.promoted_version():
        version, model = promoted, registry.load(promoted)
    else:
        _, model = train_and_evaluate(_heuristic_rows(spark, root), registry, version)
    landed = read_table(spark, root, "landed_payments", ["transaction_id", "user_id", "loaded_at"])
    scored = scoring.score_transactions(scoring.payment_users(landed), read_table(spark, root, "feature_cache"),
                                        model, version, as_of)
    scored = _kept(scored, "scores")
    log = MartStore(spark, registry.root).table("prediction_log")
    log.append(scored.join(log.read().select("transaction_id"), "transaction_id", "left_anti")
               if log.exists() else scored)
    return scored.select(*scoring.SCORE_COLUMNS)


def retrain_and_score_weekly(spark: SparkSession, root: str, cycles=("2026-03-24T00:00:00+00:00", AS_OF),
                             min_auc: float | None = None, registry: ModelRegistry | None = None) -> DataFrame:
    """Run one training and scoring cycle at each time of ``cycles``; return the lasting prediction log.

    A cycle knows only what was loaded and labelled by its time. It trains the next
    model version, promotes it (above ``min_auc``, if given) and scores the payments that
    the log lacks.
    """
    registry = registry or ModelRegistry(spark, run_dir(spark, "models"))
    log = MartStore(spark, registry.root).table("prediction_log")
    landed = read_table(spark, root, "landed_payments", ["transaction_id", "user_id", "loaded_at"])
    for number, at in enumerate(cycles, 1):
        train_and_evaluate(_confirmed_rows(spark, root, at, known_by=at), registry, str(number), min_auc)
        score_new_payments(bronze_as_of(landed, at), read_table(spark, root, "feature_cache"), registry, log, at)
    return log.read().select("transaction_id", "user_id", F.col("raw_probability").alias("fraud_probability"), "risk_tier",
                             "model_version", "feature_source")


def backtest_fraud_model(spark: SparkSession, root: str, cut="2026-03-22T00:00:00+00:00", first_date="2026-03-01",
                         last_date="2026-03-30") -> DataFrame:
    """Train on payments and labels from before ``cut`` and score the later ones.

    Each payment carries its user's features as of the start of its day, so nothing
    from the future reaches the model. Logs AUC, precision and recall of the later payments.
    """
    daily = daily_velocity_backfill(common.enriched(spark, root), first_date, last_date)
    labels = common.effective_labels(spark, root).select("transaction_id", "is_fraud", "labeled_at")
    at = ts_lit(as_timestamp(cut))
    split = F.when(F.col("event_at") >= at, "test").when(F.col("labeled_at") < at, "train")
    payments = (stage_transactions(first_landing(common.landed(spark, root)))
                .where(F.col("user_id").isNotNull() & F.col("event_date").between(first_date, last_date))
                .join(labels, "transaction_id").withColumn("split", split).where("split IS NOT NULL")
                .select("transaction_id", "user_id", "event_date", "split", "is_fraud"))
    known = payments.join(daily.withColumnRenamed("as_of_date", "event_date"), ["event_date", "user_id"], "left")
    values = [F.when(F.isnull("tx_count_30d"), feat.FALLBACK_VALUES[n]).otherwise(F.col(n).cast("double")) for n in FEATURE_NAMES]
    rows = _kept(known.select(*payments.columns, feat.feature_array(*values).alias("features")), "backtest")
    scored, report = backtest(rows)
    logging.getLogger(__name__).info("backtest from %s: %s", cut, report.asDict())
    return scored.select("transaction_id", "user_id", "event_date", "split", "features", "is_fraud", "fraud_probability")
