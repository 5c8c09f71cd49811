"""Continuously maintained aggregates: hourly payment metrics, prediction rates, dead-letter alerts.

Each is a stateful streaming aggregation in update mode with no watermark,
so a late row of any delay still updates its window. Every micro-batch
upserts the updated groups into a stored table by key; the state holds
absolute values, so a replayed batch writes the same rows again and the
tables stay exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.rules import HIGH_AMOUNT, half_up_mean_cents
from riskloom.functions.time import utc_hour
from riskloom.operators.marts import HOURLY_COLUMNS
from riskloom.operators.monitoring import prediction_rate
from riskloom.operators.alerts import dlq_alert
from riskloom.sources.store import MartStore
from riskloom.streaming.ingest import StreamPaths, trigger_options


def hourly_partials(enriched: DataFrame) -> DataFrame:
    """Running sums per (hour, user, merchant): the state that exact hourly metrics need.

    Distinct users and merchants of an hour are the distinct keys of these
    partials, so no per-hour set is ever held in one place.
    """
    return (enriched.filter(F.col("event_at").isNotNull())
            .groupBy(utc_hour(F.col("event_at")).alias("hour_bucket"), "user_id", "merchant_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").alias("amount"),
                 F.count_if(F.col("is_international")).alias("intl"),
                 F.count_if(F.col("amount") > HIGH_AMOUNT).alias("high")))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Hourly metrics (fraud rate 0.0) from the stored partials."""
    agg = partials.groupBy("hour_bucket").agg(
        F.sum("rows").cast("long").alias("tx_count"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.sum("intl").cast("long").alias("intl_count"),
        F.sum("high").cast("long").alias("high_risk_count"))
    avg = half_up_mean_cents("total_amount", "tx_count")
    return agg.withColumn("avg_amount", avg).withColumn("fraud_rate", F.lit(0.0)).select(*HOURLY_COLUMNS)


def start_hourly_metrics(enriched: DataFrame, store: MartStore, paths: StreamPaths,
                         available_now: bool = False) -> StreamingQuery:
    """Keep ``store``'s ``hourly_partials`` and ``hourly_metrics`` tables current."""
    partials_table = store.table("hourly_partials")
    hourly_table = store.table("hourly_metrics")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        partials_table.upsert(batch)
        touched = batch.select("hour_bucket").distinct()
        stored = partials_table.read_beside(touched)
        hourly_table.upsert(hourly_from_partials(stored.join(touched, "hour_bucket", "left_semi")))
        batch.unpersist()

    return (hourly_partials(enriched).writeStream.outputMode("update")
            .option("checkpointLocation", paths.checkpoint("hourly_metrics"))
            .foreachBatch(upsert).trigger(**trigger_options(available_now)).start())


def start_keyed_counts(counts: DataFrame, table_name: str, store: MartStore,
                       paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Upsert each micro-batch's updated groups into ``table_name`` by its key."""
    table = store.table(table_name)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", paths.checkpoint(table_name))
            .foreachBatch(upsert).trigger(**trigger_options(available_now)).start())


def start_prediction_rate(predictions: DataFrame, store: MartStore, paths: StreamPaths,
                          available_now: bool = False) -> StreamingQuery:
    """Per-minute prediction counts by tier and feature source, kept current."""
    return start_keyed_counts(prediction_rate(predictions), "prediction_rate", store, paths, available_now)


def start_dlq_alerts(dead_letters: DataFrame, store: MartStore, paths: StreamPaths,
                     available_now: bool = False) -> StreamingQuery:
    """Five-minute dead-letter alert windows, emitted when a window first has a dead letter."""
    return start_keyed_counts(dlq_alert(dead_letters), "dlq_alerts", store, paths, available_now)
