"""Jobs of the ingest layer: gate, dead letters, framing, bronze reads and table checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.common import AS_OF
from riskloom.operators import deadletters, quality
from riskloom.operators.staging import stamp_ingest
from riskloom.sources import bronze, messages
from riskloom.sources.schemas import TRANSACTION_COLUMNS
from riskloom.sources.tables import PAYMENT_TABLES, read_table


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_payments")


def quality_rule_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payment with the quality rules it fails."""
    return quality.quality_rule_failures(_landed(spark, root))


def split_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payment flagged valid or invalid by all four rules."""
    return quality.split_by_quality(_landed(spark, root))


def dead_letter_records(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter records of the landed payments that fail the gate."""
    flagged = quality.quality_rule_failures(_landed(spark, root))
    return quality.dead_letter_records(flagged.filter(F.size("failed_rules") > 0))


def stamp_ingest_columns(spark: SparkSession, root: str, load_time=AS_OF) -> DataFrame:
    """Landed payments stamped with a load time and their UTC event date."""
    rows = read_table(spark, root, "landed_payments", ["transaction_id", "event_time"])
    return stamp_ingest(rows, load_time).select("transaction_id", "event_time", "event_date", "loaded_at")


def enforce_payment_contract(spark: SparkSession, root: str) -> DataFrame:
    """Landed payments checked against the wire contract."""
    return quality.enforce_contract(_landed(spark, root))


def encode_payment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed payments framed as schema-1 messages keyed by user id."""
    return messages.encode_messages(_landed(spark, root), 1)


def decode_payment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic messages decoded into typed rows with schema id and readability."""
    return messages.decode_messages(read_table(spark, root, "payment_messages"))


def append_with_new_columns(spark: SparkSession, root: str) -> DataFrame:
    """Schema-2 rows (with ``channel``) appended by name to the schema-1 rows."""
    decoded = messages.decode_messages(read_table(spark, root, "payment_messages"))
    readable = decoded.filter(F.col("readable"))
    cols = TRANSACTION_COLUMNS + ["kafka_ts", "schema_id"]
    v1 = readable.filter(F.col("schema_id") == 1).select(*cols)
    v2 = readable.filter(F.col("schema_id") == 2).select(*cols[:13], "channel", *cols[13:])
    return bronze.append_evolving(v1, v2).select(*TRANSACTION_COLUMNS, "channel", "kafka_ts", "schema_id")


def bronze_as_of(spark: SparkSession, root: str, t="2026-03-15T00:00:00+00:00") -> DataFrame:
    """Landed payments as loaded by ``t``."""
    return bronze.bronze_as_of(_landed(spark, root), t)


def scan_bronze_range(spark: SparkSession, root: str, first_date="2026-03-10",
                      last_date="2026-03-12") -> DataFrame:
    """Four columns of the landed payments dated in the range."""
    cols = ["transaction_id", "user_id", "amount", "event_time"]
    return bronze.scan_range(read_table(spark, root, "landed_payments", cols), first_date, last_date, cols)


def dedupe_landed_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction id once, as first landed."""
    return bronze.first_landing(_landed(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each payment table."""
    counts = [read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in PAYMENT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def replay_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters parsed, repaired and gated again."""
    out = deadletters.replay_dead_letters(read_table(spark, root, "dead_letters"))
    return out.select(*deadletters.REPLAY_COLUMNS)
