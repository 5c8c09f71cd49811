"""Staging and enrichment on the live stream, published to the enriched topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.staging import ENRICHED_COLUMNS, enrich_transactions, stage_transactions
from riskloom.sources.messages import StreamSource
from riskloom.streaming.ingest import StreamPaths, bronze_rows, decoded_stream, trigger_options


def enriched_stream(spark: SparkSession, source: StreamSource, merchants: DataFrame) -> DataFrame:
    """Bronze-bound rows of the stream, staged and enriched against the static dimension.

    The stream-static join broadcasts the dimension (after a size check), so
    each micro-batch joins locally; ``loaded_at`` is the processing time.
    """
    rows = bronze_rows(decoded_stream(spark, source)).drop("event_date")
    return enrich_transactions(stage_transactions(rows), merchants)


def as_topic_records(enriched: DataFrame) -> DataFrame:
    """Key by transaction id, the enriched row as the JSON value."""
    return enriched.select(F.col("transaction_id").alias("key"),
                           F.to_json(F.struct(*ENRICHED_COLUMNS)).alias("value"))


def start_enrich(spark: SparkSession, source: StreamSource, merchants: DataFrame, paths: StreamPaths,
                 available_now: bool = False, kafka_options: dict | None = None) -> StreamingQuery:
    """Publish enriched rows: to Kafka when options are given, else to a file sink."""
    records = as_topic_records(enriched_stream(spark, source, merchants))
    writer = records.writeStream.option("checkpointLocation", paths.checkpoint("enriched"))
    if kafka_options:
        writer = writer.format("kafka")
        for key, value in kafka_options.items():
            writer = writer.option(key, value)
    else:
        writer = writer.format("parquet").option("path", paths.sink("enriched"))
    return writer.trigger(**trigger_options(available_now)).start()


def read_enriched(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse published records back into enriched rows."""
    return (spark.read.parquet(path).select(F.from_json("value", schema).alias("r")).select("r.*"))
