"""Bringing repaired dead letters back into the bronze table of the ingest stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import millis_to_utc_date
from riskloom.operators.deadletters import replay_dead_letters
from riskloom.sources.messages import empty_metadata
from riskloom.streaming.bronze import last_replay, read_bronze
from riskloom.streaming.ingest import BRONZE_COLUMNS, StreamPaths, load_time, write_batch


def recover_dead_letters(spark: SparkSession, dead_letters: DataFrame, paths: StreamPaths) -> None:
    """Append the letters that the repair recovers, one per transaction that bronze lacks.

    Of several letters with one transaction id the first by broker time counts. A
    replay is a batch of its own below zero, beside those of the stream, and a
    repeated one adds nothing. Letters that stay broken go to the sink
    ``unrecovered_letters`` with their reasons.
    """
    replayed = replay_dead_letters(dead_letters)
    order = F.struct("timestamp", "partition", "offset")
    fields = F.struct(*[c for c in replayed.columns if c != "transaction_id"])
    first = (replayed.where("recovered").groupBy("transaction_id").agg(F.min_by(fields, order).alias("letter"))
             .select("transaction_id", "letter.*"))
    batch_id = last_replay(spark, paths) - 1
    rows = (first.join(read_bronze(spark, paths).select("transaction_id"), "transaction_id", "left_anti")
            .withColumn("metadata", F.coalesce("metadata", empty_metadata()))
            .withColumn("kafka_ts", F.col("timestamp")).withColumn("loaded_at", load_time())
            .withColumn("event_date", millis_to_utc_date(F.col("event_time"))))
    write_batch(rows.select(*BRONZE_COLUMNS), batch_id, paths.sink("bronze"), "event_date")
    broken = replayed.where("NOT recovered").select("transaction_id", "failed_rules", "timestamp", "partition", "offset")
    write_batch(broken, 0, paths.sink("unrecovered_letters"))
