"""Dropping redelivered copies of a transaction on the stream, within a lateness bound or for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sizing import broadcast_if_small
from riskloom.sources.messages import DECODED_FIELDS, StreamSource, decode_messages
from riskloom.sources.schemas import MESSAGE_SCHEMA
from riskloom.streaming.ingest import (
    BRONZE_COLUMNS, StreamPaths, bronze_rows, dead_letter_rows, decoded_stream, read_sink, trigger_options, write_batch,
)
from riskloom.streaming.reorder import MICROS, ReorderBuffer

LATENESS_SECONDS = 600
PLACE = ["topic", "partition", "offset"]


def readable_messages(messages: DataFrame) -> DataFrame:
    return decode_messages(messages).filter("readable").select(*PLACE, "schema_id", *DECODED_FIELDS, "kafka_ts")


def without_copies(deliveries: DataFrame, lateness: int, released: Column) -> DataFrame:
    """``deliveries`` without copies of a transaction sent up to ``lateness`` seconds before.

    A delivery that comes after a later one was ``released`` is a copy of that one. Messages
    without a transaction id are no copies of each other.
    """
    key = F.coalesce(F.col("transaction_id"), F.concat_ws(":", F.lit("offset"), *PLACE))
    order, length = Window.partitionBy("_key").orderBy("kafka_ts", *PLACE), lateness * MICROS
    near = Window.partitionBy("_key").orderBy(F.unix_micros("kafka_ts")).rangeBetween(0, length)
    gap = F.unix_micros("kafka_ts") - F.unix_micros(F.lag("kafka_ts").over(order))
    marked = deliveries.withColumn("_key", key).withColumns({
        "_copy": F.coalesce(gap <= length, F.lit(False)), "_released": released, "_overtaken": F.max(released).over(near)})
    return marked.where("_released OR NOT (_copy OR _overtaken)").drop("_key", "_copy", "_released", "_overtaken")


def _held_messages(spark: SparkSession, paths: StreamPaths, delay: int) -> ReorderBuffer:
    schema = readable_messages(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return ReorderBuffer(spark, paths.sink("deduped_deliveries"), schema, "kafka_ts", delay)


def start_dedupe(messages: DataFrame, paths: StreamPaths, available_now: bool = False,
                 lateness: int = LATENESS_SECONDS) -> StreamingQuery:
    """Write each transaction's first delivery by broker time; late messages are kept unless they are copies.

    Messages are held until broker time has passed them by ``lateness``, so that the result
    does not depend on how the stream falls into micro-batches. Then they are compared with the stored
    deliveries of that stretch of time only. ``read_deduped`` shows the result at any moment.
    """
    buffer = _held_messages(messages.sparkSession, paths, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = readable_messages(batch).persist()  # one trigger's messages
        before, now, first = buffer.add(rows, batch_id)
        rows.unpersist()
        held = buffer.between(min(before, first) - lateness * MICROS, now, batch_id)
        at = F.unix_micros("kafka_ts")
        released = (at <= before) & (F.col("batch_id") < batch_id)
        fresh = without_copies(held, lateness, released).where(~released).drop("batch_id")
        write_batch(fresh, batch_id, paths.sink("deduped"))

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint("deduped"))
            .trigger(**trigger_options(available_now)).start())


def read_deduped(spark: SparkSession, paths: StreamPaths, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """The messages that ``start_dedupe`` has written, and those still held that are no copies so far."""
    buffer = _held_messages(spark, paths, lateness)
    last = buffer.last_batch()
    horizon = buffer.horizon(last)
    released = F.unix_micros("kafka_ts") <= horizon
    held = without_copies(buffer.between(horizon - lateness * MICROS, 2**62, last), lateness, released).where(~released)
    columns = buffer.schema.names
    return read_sink(spark, paths.sink("deduped")).select(*columns).union(held.select(*columns))


def start_deduped_ingest(spark: SparkSession, source: StreamSource, paths: StreamPaths,
                         available_now: bool = False) -> StreamingQuery:
    """Ingest into bronze with each transaction once, and rejects into the dead letters.

    The query's state keeps the first message of every transaction by broker time,
    so a copy is dropped however late it comes, and each micro-batch does work in
    proportion to its own size. Should a late message turn out to be the first,
    its row is written with ``replaces`` set, which hides the earlier written copy from
    ``read_deduped_bronze``. Use the RocksDB state store: the state grows with bronze.
    """
    decoded = decoded_stream(spark, source, keep=("key", "value"))
    rows = bronze_rows(decoded, keep=("partition", "offset")).withColumn("seen", F.current_timestamp())
    first = F.min_by(F.struct(*BRONZE_COLUMNS, "seen"), F.struct("kafka_ts", "partition", "offset"))
    firsts = (rows.groupBy("transaction_id").agg(first.alias("row"), F.min("seen").alias("since"), F.max("seen").alias("now"))
              .select("row", (F.col("since") < F.col("now")).alias("replaces"), (F.col("row.seen") == F.col("now")).alias("is_new")))
    letters = dead_letter_rows(decoded).select(F.struct("*").alias("letter"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # one trigger's messages; computing them twice would update the state twice
        try:
            write_batch(batch.where("is_new").select(*[f"row.{c}" for c in BRONZE_COLUMNS], "replaces"), batch_id,
                        paths.sink("deduped_bronze"), "event_date")
            write_batch(batch.where("letter IS NOT NULL").select("letter.*"), batch_id, paths.sink("dead_letters"))
        finally:
            batch.unpersist()

    return (firsts.unionByName(letters, allowMissingColumns=True).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", paths.checkpoint("deduped_bronze")).trigger(**trigger_options(available_now)).start())


def read_deduped_bronze(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Bronze as ``start_deduped_ingest`` wrote it, without rows that a later batch replaced."""
    bronze = read_sink(spark, paths.sink("deduped_bronze"))
    newer = bronze.where("replaces").select(F.col("transaction_id").alias("_id"), F.col("batch_id").alias("_batch"))
    replaced = (F.col("transaction_id") == F.col("_id")) & (F.col("batch_id") < F.col("_batch"))
    return bronze.join(broadcast_if_small(newer), replaced, "left_anti").drop("replaces", "batch_id")
