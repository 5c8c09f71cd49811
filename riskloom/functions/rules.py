"""Named predicates and tiering rules shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount tiers: above the first bound is "high", above the second "medium".
HIGH_AMOUNT = 2000
MEDIUM_AMOUNT = 500

# Probability tiers of the fraud model.
HIGH_PROBABILITY = 0.7
MEDIUM_PROBABILITY = 0.4

# Accepted values of the staged data tests.
ACCEPTED_CURRENCIES = ["USD", "NGN", "GBP", "EUR"]
ACCEPTED_DEVICE_TYPES = ["mobile", "web", "atm", "pos"]


def finite_positive(col: Column) -> Column:
    """True when ``col`` is a finite number above 0.

    Spark orders NaN above every number, so ``< Infinity`` excludes both NaN
    and +Infinity. NULL input gives NULL.
    """
    return (col > F.lit(0.0)) & (col < F.lit(float("inf")))


def ingest_rules() -> dict[str, Column]:
    """What each ingest rule asks of a row, in report order."""
    return {
        "amount_positive": finite_positive(F.col("amount")),
        "user_id_not_null": F.isnotnull("user_id"),
        "tx_id_not_null": F.isnotnull("transaction_id"),
        "valid_event_time": F.col("event_time") > 0,
    }


def failed_rules(rules: Mapping[str, Column] | None = None) -> Column:
    """The names of the rules that do not hold for a row; a NULL answer does not hold."""
    asked = ingest_rules() if rules is None else rules
    return F.array_compact(F.array(*[F.when(~holds | holds.isNull(), name) for name, holds in asked.items()]))


def all_rules_pass(rules: Mapping[str, Column] | None = None) -> Column:
    return F.size(failed_rules(rules)) == 0


def amount_risk_tier(amount: Column) -> Column:
    return (F.when(amount > HIGH_AMOUNT, "high")
            .when(amount > MEDIUM_AMOUNT, "medium")
            .otherwise("low"))


def high_risk_international(is_international: Column, amount: Column) -> Column:
    return F.coalesce(is_international & (amount > MEDIUM_AMOUNT), F.lit(False))


def probability_tier(probability: Column) -> Column:
    return (F.when(probability > HIGH_PROBABILITY, "high")
            .when(probability > MEDIUM_PROBABILITY, "medium")
            .otherwise("low"))


def successful_prediction() -> Column:
    """A logged request that returned a score."""
    return (F.col("status_code") == 200) & F.col("fraud_probability").isNotNull()


def half_up_mean_cents(sum_col: str, count_col: str) -> Column:
    """Mean of positive cent amounts, rounded half up to cents, in exact integer arithmetic.

    ``sum_col`` holds a decimal sum with 2 places and ``count_col`` its row
    count. ``(2 * cents + n) div (2 * n)`` is an integral division, so no
    intermediate decimal scale can round the quotient before the final
    rounding, however many rows a group has.
    """
    cents = f"CAST({sum_col} * 100 AS DECIMAL(38,0))"
    return F.expr(f"CAST(({cents} * 2 + {count_col}) div ({count_col} * 2) AS DECIMAL(20,0)) / 100"
                  ).cast("decimal(18,2)")
