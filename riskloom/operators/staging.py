"""Silver layer: staged and enriched payments, and the look-back slice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import amount_risk_tier, finite_positive, high_risk_international
from riskloom.functions.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from riskloom.functions.time import (
    SECONDS_PER_DAY, as_date, millis_to_seconds_ts, millis_to_utc_date, ts_lit, utc_date,
)

STAGED_COLUMNS = [
    "transaction_id", "user_id", "amount", "currency", "merchant_id", "merchant_name",
    "country", "city", "device_id", "device_type", "event_at", "is_international",
    "event_date", "loaded_at",
]
ENRICHED_COLUMNS = STAGED_COLUMNS + [
    "merchant_category", "merchant_risk_tier", "amount_risk_tier", "is_high_risk_international",
]


def can_be_staged() -> Column:
    """Whether a landed row has an id and a finite amount above 0."""
    return F.col("transaction_id").isNotNull() & F.coalesce(finite_positive(F.col("amount")), F.lit(False))


def staged_columns() -> list[Column]:
    """The staged columns, from those of a landed row."""
    event_at = millis_to_seconds_ts(F.col("event_time"))
    return [
        F.col("transaction_id"),
        F.col("user_id"),
        F.col("amount").try_cast("decimal(18,2)").alias("amount"),
        F.upper("currency").alias("currency"),
        F.col("merchant_id"),
        F.lower(F.trim(F.col("merchant_name"), F.lit(" \t"))).alias("merchant_name"),
        F.upper("country").alias("country"),
        F.col("city"),
        F.col("device_id"),
        F.col("device_type"),
        event_at.alias("event_at"),
        F.col("is_international"),
        utc_date(event_at).alias("event_date"),
        F.col("loaded_at"),
    ]


def stage_transactions(landed: DataFrame) -> DataFrame:
    """Type and normalise landed payments.

    Keeps rows with an id and a finite amount above 0 (judged on the raw
    double, so 0.004 survives as 0.00). The amount becomes decimal(18,2)
    rounded half up; currency and country are upper-cased; merchant names lose
    surrounding blanks and tabs and are lower-cased; ``event_at`` is the event
    time truncated to whole seconds and ``event_date`` its UTC date. Repeated
    rows stay repeated: de-duplication is a separate, explicit step.
    """
    return landed.filter(can_be_staged()).select(*staged_columns())


def enrich_transactions(staged: DataFrame, merchants: DataFrame,
                        broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add merchant category and tier, amount tier and the high-risk international flag.

    A left join on the exact ``merchant_id`` keeps every staged row; a missing
    merchant or a NULL value reads as category 'unknown' and tier 'medium'.
    The dimension is broadcast when its row count is within ``broadcast_rows``,
    so the payments are never shuffled for this join.
    """
    dim = merchants.select(
        "merchant_id",
        F.col("category").alias("_category"),
        F.col("risk_tier").alias("_risk_tier"),
    )
    joined = staged.join(broadcast_if_small(dim, broadcast_rows), "merchant_id", "left")
    return joined.select(
        *STAGED_COLUMNS,
        F.coalesce("_category", F.lit("unknown")).alias("merchant_category"),
        F.coalesce("_risk_tier", F.lit("medium")).alias("merchant_risk_tier"),
        amount_risk_tier(F.col("amount")).alias("amount_risk_tier"),
        high_risk_international(F.col("is_international"), F.col("amount")).alias(
            "is_high_risk_international"),
    )


def recent_transactions(enriched: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows with ``event_at`` in [as_of - days, as_of], both bounds included.

    The upper bound keeps backfills from seeing the future; NULL times drop out.
    """
    end = ts_lit(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    return enriched.filter(F.col("event_at").between(start, end))


def stamp_ingest(df: DataFrame, loaded_at) -> DataFrame:
    """Add ``loaded_at`` and the UTC ``event_date`` of the millisecond event time."""
    return (df.withColumn("event_date", millis_to_utc_date(F.col("event_time")))
            .withColumn("loaded_at", ts_lit(loaded_at)))


def event_date_range(df: DataFrame, first_date, last_date) -> DataFrame:
    """Rows whose UTC event date lies in [first_date, last_date].

    The range is also stated on the raw ``event_time`` so the Parquet scan can
    skip row groups, and on a stored ``event_date`` partition column when the
    table has one, so whole partitions are pruned.
    """
    first, last = as_date(first_date), as_date(last_date)
    epoch = dt.date(1970, 1, 1)
    lo = (first - epoch).days * SECONDS_PER_DAY * 1000
    hi = ((last - epoch).days + 1) * SECONDS_PER_DAY * 1000
    out = df.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    if "event_date" in df.columns:
        out = out.filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    return out
