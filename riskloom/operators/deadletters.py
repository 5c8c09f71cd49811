"""Replaying dead letters: parse, repair and gate them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.jsontext import computed_once, is_json_object, parse_object
from riskloom.functions.rules import ACCEPTED_DEVICE_TYPES, failed_rules
from riskloom.sources.schemas import TRANSACTION_SCHEMA_V2

# Event times above 0 and below this are taken as seconds, not milliseconds.
SECONDS_LIMIT = 100_000_000_000


def repair(rows: DataFrame) -> DataFrame:
    """The fixed repair: trim and lower-case device types; seconds become milliseconds."""
    et = F.col("event_time")
    return (rows.withColumn("device_type", F.lower(F.trim(F.col("device_type"))))
            .withColumn("event_time", F.when((et > 0) & (et < SECONDS_LIMIT), et * 1000).otherwise(et)))


def replay_dead_letters(dead_letters: DataFrame, rules=None) -> DataFrame:
    """Per dead letter: the parsed and repaired fields, the rules still failed and a verdict.

    ``recovered`` rows parse, pass every rule and carry an accepted device
    type; they are ready for the bronze append. Unparseable values fail with
    the single reason 'unparseable'.
    """
    read = F.struct(is_json_object(F.col("value")).alias("parsed"), parse_object(F.col("value"), TRANSACTION_SCHEMA_V2).alias("tx"))
    parsed = dead_letters.select("partition", "offset", "timestamp", computed_once(read).alias("_read")).select("*", "_read.parsed")
    fields = [f.name for f in TRANSACTION_SCHEMA_V2.fields]
    rows = parsed.select("partition", "offset", "timestamp", "parsed",
                         *[F.when(F.col("parsed"), F.col(f"_read.tx.{c}")).alias(c) for c in fields])
    fixed = repair(rows)
    reasons = F.when(F.col("parsed"), failed_rules(rules)).otherwise(F.array(F.lit("unparseable")))
    return (fixed.withColumn("failed_rules", reasons)
            .withColumn("recovered", F.col("parsed") & (F.size("failed_rules") == 0)
                        & F.coalesce(F.col("device_type").isin(ACCEPTED_DEVICE_TYPES), F.lit(False))))


REPLAY_COLUMNS = ["partition", "offset", "parsed", "transaction_id", "user_id", "amount",
                  "event_time", "device_type", "failed_rules", "recovered"]
