"""The bronze table: appends, schema evolution, time travel, range scans and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.time import millis_to_utc_date, ts_lit
from riskloom.operators.staging import event_date_range


def append_evolving(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``existing`` by column name, accepting new columns."""
    return existing.unionByName(batch, allowMissingColumns=True)


def bronze_as_of(bronze: DataFrame, t) -> DataFrame:
    """The append-only table as loaded by ``t`` (bound included)."""
    return bronze.filter(F.col("loaded_at") <= ts_lit(t))


def scan_range(bronze: DataFrame, first_date, last_date, columns: list[str]) -> DataFrame:
    """``columns`` plus ``event_date`` for rows whose event date is in the range.

    The column list reaches the scan's read schema and the bounds on the raw
    event time become pushed Parquet filters.
    """
    rows = event_date_range(bronze, first_date, last_date)
    return rows.select(*columns, millis_to_utc_date(F.col("event_time")).alias("event_date"))


def first_landing(landed: DataFrame) -> DataFrame:
    """One row per non-NULL transaction id: its first landing.

    Order: earliest ``loaded_at``, then ``kafka_ts``, then the smallest
    ``user_id``, ``event_time`` and ``amount`` (NULLs last, NaN above every
    number), then the remaining fields so the pick is deterministic.
    ``min_by`` is an ordinary aggregate that combines map-side, so replays of
    one id never gather in one task before reduction.
    """
    cols = landed.columns
    order_cols = ["loaded_at", "kafka_ts", "user_id", "event_time", "amount",
                  "currency", "merchant_id", "merchant_name", "country", "city",
                  "device_id", "device_type", "is_international"]
    key = []
    for c in order_cols:
        key += [F.col(c).isNull(), F.col(c)]
    key += [F.col("metadata").isNull(), F.to_json(F.col("metadata"))]
    return (landed.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.min_by(F.struct(*[c for c in cols if c != "transaction_id"]), F.struct(*key)).alias("_row"))
            .select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in cols if c != "transaction_id"])
            .select(*cols))
