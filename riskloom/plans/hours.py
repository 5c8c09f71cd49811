"""Hourly metrics kept current by redoing only the hours that have news."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sizing import broadcast_if_small
from riskloom.functions.time import as_timestamp, ts_lit, utc_hour
from riskloom.operators.labels import effective_fraud_labels, fraud_ids
from riskloom.operators.marts import hourly_metrics
from riskloom.operators.staging import enrich_transactions, stage_transactions
from riskloom.sources.store import MartStore


def _known(column: str, until: dt.datetime | None, after: dt.datetime | None = None) -> Column:
    """Rows that came after ``after`` and until ``until``; no limit where a time is None."""
    rows = F.lit(True) if until is None else F.col(column) <= ts_lit(until)
    return rows if after is None else rows & (F.col(column) > ts_lit(after))


def _latest(df: DataFrame, column: str) -> dt.datetime | None:
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def hours_with_news(landed: DataFrame, labels: DataFrame, before: dict[str, dt.datetime | None]) -> DataFrame:
    """``hour_bucket`` of every payment that came after ``before``, or whose label did."""
    payments = stage_transactions(landed.where(_known("loaded_at", None, before["loaded_at"])))
    news = labels.where(_known("labeled_at", None, before["labeled_at"])).select("transaction_id").distinct()
    labelled = stage_transactions(landed).join(broadcast_if_small(news), "transaction_id", "left_semi")
    hours = payments.select("event_at").union(labelled.select("event_at")).where("event_at IS NOT NULL")
    return hours.select(utc_hour(F.col("event_at")).alias("hour_bucket")).distinct()


def refresh_hours(landed: DataFrame, merchants: DataFrame, labels: DataFrame, store: MartStore, at=None) -> DataFrame:
    """Bring the stored ``hourly_metrics`` up to date and return them.

    Only payments loaded and labels given by ``at`` count; by default all do. The store
    notes how far each refresh saw. The next one looks for what came since, and
    recomputes the hours of these payments and labels alone, stamping them with
    ``refreshed_at``. The note is written last, so a refresh that stops halfway is repeated in full.
    """
    table, notes = store.table("hourly_metrics"), store.table("hourly_refreshes")
    landed, labels = landed.where(_known("loaded_at", at)), labels.where(_known("labeled_at", at))
    seen = {"loaded_at": at or _latest(landed, "loaded_at"), "labeled_at": at or _latest(labels, "labeled_at")}
    touched = None
    if table.exists() and notes.exists():
        before = {c: _latest(notes.read(), c) for c in seen}
        # One row per hour of history at most.
        hours = [r[0] for r in hours_with_news(landed, labels, before).select(F.unix_seconds("hour_bucket")).collect()]
        if not hours:
            return table.read()
        touched = landed.sparkSession.createDataFrame([(h,) for h in hours], "hour long")
        # The range reaches the scan, which skips the files and row groups of other times.
        landed = landed.where(F.col("event_time").between(min(hours) * 1000 - 999, max(hours) * 1000 + 3_599_999))
    payments = enrich_transactions(stage_transactions(landed), merchants)
    if touched is not None:
        payments = payments.join(F.broadcast(touched), F.unix_seconds(utc_hour(F.col("event_at"))) == F.col("hour"), "left_semi")
    metrics = hourly_metrics(payments, fraud_ids(effective_fraud_labels(labels)))
    stamp = F.current_timestamp() if at is None else ts_lit(at)
    stored = table.upsert(metrics.withColumn("refreshed_at", stamp))
    note = tuple(None if t is None else as_timestamp(t) for t in seen.values())
    notes.append(landed.sparkSession.createDataFrame([(1, *note)], "id int, loaded_at timestamp, labeled_at timestamp"))
    return stored
