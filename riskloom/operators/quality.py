"""The ingest quality gate, the wire contract and the data tests.

Every test returns the offending rows, so an empty result is a pass, and the
report runs them all as a handful of aggregates over each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import (
    ACCEPTED_CURRENCIES, ACCEPTED_DEVICE_TYPES, all_rules_pass, failed_rules,
)
from riskloom.functions.time import seconds_between, ts_lit
from riskloom.operators.staging import can_be_staged, staged_columns
from riskloom.sources.schemas import TRANSACTION_COLUMNS

# The 13 data tests, in report order.
ASSERTIONS = [
    "not_null_landed_transaction_id",
    "not_null_landed_user_id",
    "not_null_landed_amount",
    "not_null_landed_event_time",
    "not_null_staged_transaction_id",
    "unique_staged_transaction_id",
    "not_null_staged_user_id",
    "not_null_staged_amount",
    "accepted_staged_currency",
    "accepted_staged_device_type",
    "not_null_staged_event_at",
    "fraud_rate_reasonable",
    "no_future_events",
]

LANDED_NOT_NULL = ["transaction_id", "user_id", "amount", "event_time"]
STAGED_NOT_NULL = ["transaction_id", "user_id", "amount", "event_at"]


def quality_rule_failures(df: DataFrame, rules=None) -> DataFrame:
    """Every row with ``failed_rules``: the names of the rules it fails, in order."""
    return df.withColumn("failed_rules", failed_rules(rules))


def split_by_quality(df: DataFrame, rules=None) -> DataFrame:
    """Every row with ``is_valid``: true exactly when it fails no rule."""
    return df.withColumn("is_valid", all_rules_pass(rules))


def split_frames(df: DataFrame, rules=None) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``; together they hold every input row exactly once."""
    flagged = split_by_quality(df, rules)
    valid = flagged.filter(F.col("is_valid")).drop("is_valid")
    invalid = flagged.filter(~F.col("is_valid")).drop("is_valid")
    return valid, invalid


def dead_letter_records(rejected: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Dead-letter form of rejected rows: the key as text and the whole row as JSON.

    NULL members are omitted, timestamps are ISO-8601 text and maps become
    objects, so parsing ``value`` gives back the row.
    """
    payload = [c for c in rejected.columns if c != "failed_rules"]
    out = rejected.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*payload), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"),
        *(["failed_rules"] if "failed_rules" in rejected.columns else []),
    )
    return out


def enforce_contract(df: DataFrame) -> DataFrame:
    """Check rows against the wire contract.

    ``violations`` lists, in column order, each of the 12 scalar fields that
    is NULL, plus ``device_type`` when it is not exactly one of the four
    accepted values (listed once). ``metadata`` NULL becomes an empty map.
    """
    scalar = [c for c in TRANSACTION_COLUMNS if c != "metadata"]
    checks: list[Column] = []
    for name in scalar:
        bad = F.col(name).isNull()
        if name == "device_type":
            bad = bad | ~F.col(name).isin(ACCEPTED_DEVICE_TYPES)
        checks.append(F.when(F.coalesce(bad, F.lit(True)), F.lit(name)))
    return (df.withColumn("metadata", F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>")))
            .withColumn("violations", F.array_compact(F.array(*checks)))
            .withColumn("contract_ok", F.size("violations") == 0))


def not_null_failures(landed: DataFrame) -> DataFrame:
    """One row per (row, column) that breaks a not-null test on landed or staged payments.

    Both tables are judged in one scan of the landed rows: a landed row is a
    staged row when it has an id and a positive finite amount, and its staged
    columns are NULL exactly when the landed ones are (the staged amount is
    NULL only if it overflows the decimal type).
    """
    is_staged = can_be_staged()
    staged_amount_null = F.col("amount").try_cast("decimal(18,2)").isNull()
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit("landed_payments").alias("t"), F.lit(c).alias("c")))
              for c in LANDED_NOT_NULL]
    staged_null = {
        "transaction_id": F.col("transaction_id").isNull(),
        "user_id": F.col("user_id").isNull(),
        "amount": staged_amount_null,
        "event_at": F.col("event_time").isNull(),
    }
    checks += [F.when(is_staged & staged_null[c],
                      F.struct(F.lit("stage_transactions").alias("t"), F.lit(c).alias("c")))
               for c in STAGED_NOT_NULL]
    return (landed.select("transaction_id", "user_id", "loaded_at",
                          F.explode(F.array_compact(F.array(*checks))).alias("_f"))
            .select(F.col("_f.t").alias("table_name"), F.col("_f.c").alias("column_name"),
                    "transaction_id", "user_id", "loaded_at"))


def duplicate_ids(staged: DataFrame) -> DataFrame:
    """Non-NULL ids that occur in two or more staged rows, with their counts."""
    return (staged.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def unaccepted_values(staged: DataFrame) -> DataFrame:
    """Staged currency and device-type values outside their lists, with counts; NULL passes."""
    pairs = F.array(
        F.when(~F.col("currency").isin(ACCEPTED_CURRENCIES),
               F.struct(F.lit("currency").alias("column_name"), F.col("currency").alias("value"))),
        F.when(~F.col("device_type").isin(ACCEPTED_DEVICE_TYPES),
               F.struct(F.lit("device_type").alias("column_name"), F.col("device_type").alias("value"))),
    )
    return (staged.select(F.explode(F.array_compact(pairs)).alias("_p"))
            .groupBy("_p.column_name", "_p.value").agg(F.count(F.lit(1)).alias("occurrences")))


def high_fraud_hours(hourly: DataFrame, limit: float = 0.5) -> DataFrame:
    """Hours whose fraud rate is strictly above ``limit``."""
    return hourly.filter(F.col("fraud_rate") > limit).select("hour_bucket", "fraud_rate")


def _too_late(event_at: str, as_of) -> Column:
    return F.col(event_at) > ts_lit(as_of) + F.make_dt_interval(F.lit(0), F.lit(1))


def future_events(staged: DataFrame, as_of) -> DataFrame:
    """Staged rows dated more than one hour after ``as_of``."""
    return (staged.filter(_too_late("event_at", as_of))
            .select("transaction_id", "event_at", ts_lit(as_of).alias("checked_at")))


def freshness(landed: DataFrame, as_of, max_age: float = 300) -> DataFrame:
    """One row: the latest load at or before ``as_of``, its age and a verdict.

    'empty' when nothing was loaded, 'stale' when older than ``max_age``
    seconds (exactly ``max_age`` is still fresh), else 'fresh'.
    """
    t = ts_lit(as_of)
    latest = (landed.filter(F.col("loaded_at") <= t)
              .agg(F.max("loaded_at").alias("latest_loaded_at")))
    age = seconds_between(t, F.col("latest_loaded_at"))
    return latest.select(
        "latest_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("latest_loaded_at").isNull(), "empty")
        .when(age > max_age, "stale").otherwise("fresh").alias("status"))


def _row_tests(landed: DataFrame, as_of) -> DataFrame:
    """One row with the failures of every test that judges rows one by one."""
    rows = landed.select(*LANDED_NOT_NULL, F.when(can_be_staged(), F.struct(*staged_columns())).alias("staged"))
    missing = [F.count_if(F.col(c).isNull()).alias(f"not_null_landed_{c}") for c in LANDED_NOT_NULL]
    missing += [F.count_if(F.col("staged").isNotNull() & F.col(f"staged.{c}").isNull()).alias(f"not_null_staged_{c}")
                for c in STAGED_NOT_NULL]
    accepted = {"currency": ACCEPTED_CURRENCIES, "device_type": ACCEPTED_DEVICE_TYPES}
    values = [F.count_distinct(F.when(~F.col(f"staged.{c}").isin(known), F.col(f"staged.{c}"))).alias(f"accepted_staged_{c}")
              for c, known in accepted.items()]
    return rows.agg(*missing, *values, F.count_if(_too_late("staged.event_at", as_of)).alias("no_future_events"))


def quality_report(landed: DataFrame, staged: DataFrame, hourly: DataFrame, as_of,
                   fraud_limit: float = 0.5) -> DataFrame:
    """Failure count and verdict of each of the 13 data tests.

    All tests that judge rows by themselves share one scan of the landed rows.
    Only uniqueness and the hourly fraud rate need aggregates of their own.
    """
    unique = duplicate_ids(staged).agg(F.count(F.lit(1)).alias("unique_staged_transaction_id"))
    fraud = high_fraud_hours(hourly, fraud_limit).agg(F.count(F.lit(1)).alias("fraud_rate_reasonable"))

    def failures(one_row: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{a}', CAST({a} AS BIGINT)" for a in one_row.columns)
        return one_row.selectExpr(f"stack({len(one_row.columns)}, {pairs}) AS (assertion, failures)")

    return (failures(_row_tests(landed, as_of)).union(failures(unique)).union(failures(fraud))
            .withColumn("verdict", F.when(F.col("failures") == 0, "pass").otherwise("fail")))
