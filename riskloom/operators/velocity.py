"""Per-user velocity features: the 30-day window, daily backfills and rolling sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.rules import HIGH_AMOUNT, half_up_mean_cents
from riskloom.functions.time import SECONDS_PER_DAY, as_date
from riskloom.operators.rolling import exact_stddev, rolling_window
from riskloom.operators.staging import recent_transactions

VELOCITY_COLUMNS = [
    "user_id", "tx_count_30d", "avg_amount_30d", "stddev_amount_30d", "max_amount_30d",
    "unique_devices_30d", "unique_countries_30d", "intl_tx_count_30d",
    "high_amount_count_30d", "last_tx_at",
]


def velocity_aggregates() -> list[Column]:
    """The velocity aggregates, of the 30-day mart.

    The average is finished by ``with_velocity_average`` from the exact sum,
    rounded half up to cents; the standard
    deviation is the sample one (NULL for one row). Distinct counts are exact:
    Catalyst expands them into a shuffle on (user, value), which spreads even a
    very active user over many tasks before the per-user merge.
    """
    return [
        F.count(F.lit(1)).alias("tx_count_30d"),
        F.sum("amount").alias("_amount_sum"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev_amount_30d"),
        F.max("amount").cast("decimal(18,2)").alias("max_amount_30d"),
        F.count_distinct("device_id").alias("unique_devices_30d"),
        F.count_distinct("country").alias("unique_countries_30d"),
        F.count_if(F.col("is_international")).alias("intl_tx_count_30d"),
        F.count_if(F.col("amount") > HIGH_AMOUNT).alias("high_amount_count_30d"),
        F.max("event_at").alias("last_tx_at"),
    ]


def with_velocity_average(aggregated: DataFrame) -> DataFrame:
    """Turn the exact amount sum into the half-up average in cents."""
    return aggregated.withColumn("avg_amount_30d", half_up_mean_cents("_amount_sum", "tx_count_30d"))


def user_velocity(enriched: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row per user with payments in [as_of - days, as_of]."""
    window = recent_transactions(enriched, as_of, days).filter(F.col("user_id").isNotNull())
    return with_velocity_average(window.groupBy("user_id").agg(*velocity_aggregates())).select(*VELOCITY_COLUMNS)


def daily_velocity_backfill(enriched: DataFrame, first_date, last_date, days: int = 30) -> DataFrame:
    """User velocity as of midnight UTC of every date in [first_date, last_date].

    Payments are first summed per user and day. Each such sum enters the window on one
    date and leaves it on another, and so does each device or country, once for all
    days on which its visits overlap. Between these dates nothing changes for the user, so one
    sweep over them gives every snapshot, and no snapshot sees a later payment.
    """
    epoch = dt.date(1970, 1, 1)
    first, last = ((as_date(d) - epoch).days for d in (first_date, last_date))
    secs = F.unix_seconds("event_at")
    # The first and the last date whose window holds the payment. One at midnight is held a date longer.
    enters = F.ceil(secs / F.lit(SECONDS_PER_DAY)).cast("int")
    leaves = F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int") + days
    rows = (enriched.where("user_id IS NOT NULL AND event_at IS NOT NULL")
            .select("user_id", "amount", "device_id", "country", "is_international", "event_at", enters.alias("day"), leaves.alias("until"))
            .where((F.col("day") <= last) & (F.col("until") >= first)))
    amount = F.col("amount")
    sums = {"n": F.count(F.lit(1)), "total": F.sum(amount), "squares": F.sum(amount * amount),
            "intl": F.count_if("is_international"), "high": F.count_if(amount > HIGH_AMOUNT)}
    daily = rows.groupBy("user_id", "day", "until").agg(
        *[total.alias(name) for name, total in sums.items()], F.max("amount").alias("top"), F.max("event_at").alias("last_tx_at"))
    gone = daily.select("user_id", (F.col("until") + 1).alias("day"), *[(-F.col(name)).alias(name) for name in sums])
    longer = F.col("until") - F.col("day") == days
    steps = daily.withColumns({"top_longer": F.when(longer, F.col("top")), "top": F.when(~longer, F.col("top"))}).drop("until")
    steps = steps.unionByName(gone, allowMissingColumns=True)
    for name, column in (("devices", "device_id"), ("countries", "country")):
        steps = steps.unionByName(_value_stays(rows, column, name), allowMissingColumns=True)
    totals = [*sums, "devices", "countries"]
    steps = steps.groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in totals],
                                                *[F.max(c).alias(c) for c in ("top", "top_longer", "last_tx_at")])

    by_day = Window.partitionBy("user_id").orderBy("day")
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    top = F.greatest(F.max("top").over(by_day.rangeBetween(1 - days, 0)), F.max("top_longer").over(by_day.rangeBetween(-days, 0)))
    now = steps.select("user_id", "day", (F.coalesce(F.lead("day").over(by_day), F.col("day") + 1) - 1).alias("until"), top.alias("top"),
                       *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals], F.max("last_tx_at").over(so_far).alias("last_tx_at"))
    now = now.where((F.col("n") > 0) & (F.col("until") >= first) & (F.col("day") <= last))
    dates = F.sequence(F.greatest("day", F.lit(first)), F.least("until", F.lit(last)))
    return now.withColumn("day", F.explode(dates)).select(
        F.date_from_unix_date("day").alias("as_of_date"), "user_id", F.col("n").alias("tx_count_30d"),
        half_up_mean_cents("total", "n").alias("avg_amount_30d"), exact_stddev(F.col("n"), F.col("total"), F.col("squares")).alias("stddev_amount_30d"),
        F.col("top").cast("decimal(18,2)").alias("max_amount_30d"), F.col("devices").alias("unique_devices_30d"),
        F.col("countries").alias("unique_countries_30d"), F.col("intl").alias("intl_tx_count_30d"), F.col("high").alias("high_amount_count_30d"), "last_tx_at")


def _value_stays(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Per user, +1 on the date on which a value comes into the window and -1 on the date after its last."""
    seen = rows.where(F.col(column).isNotNull()).groupBy("user_id", column, "day").agg(F.max("until").alias("until"))
    order = Window.partitionBy("user_id", column).orderBy("day")
    seen = seen.select("user_id", "day", "until", F.lag("until").over(order).alias("before"), F.lead("day").over(order).alias("after"))
    comes = F.when(F.expr("before IS NULL OR before < day"), F.struct("day", F.lit(1).cast("long").alias(name)))
    goes = F.when(F.expr("after IS NULL OR after > until"), F.struct((F.col("until") + 1).alias("day"), F.lit(-1).cast("long").alias(name)))
    return seen.select("user_id", F.explode(F.array_compact(F.array(comes, goes))).alias("step")).select("user_id", "step.*")


def rolling_user_amounts(enriched: DataFrame, days: int = 1) -> DataFrame:
    """Per payment: the user's payment count and amount over the trailing ``days``."""
    rows = enriched.select("transaction_id", "user_id", "event_at", "amount")
    out = rolling_window(rows, "user_id", days, {"tx_count_1d": ("count", F.lit(1)), "amount_sum_1d": ("sum", "amount")})
    return out.withColumn("amount_sum_1d", F.col("amount_sum_1d").cast("decimal(28,2)"))


def payment_time_features(staged: DataFrame, days: int = 30) -> DataFrame:
    """Per payment: the velocity features of its user at that very moment.

    They cover the trailing ``days`` up to the payment's time, which repeated and tied
    payments share; a model can thus learn from each payment as it looked then.
    """
    rows = staged.select("transaction_id", "user_id", "event_at", "amount", "device_id", "country", "is_international")
    out = rolling_window(rows, "user_id", days, {
        "tx_count_30d": ("count", F.lit(1)), "_total": ("sum", "amount"), "stddev_amount_30d": ("stddev", "amount"),
        "max_amount_30d": ("max", "amount"), "unique_devices_30d": ("count_distinct", "device_id"),
        "unique_countries_30d": ("count_distinct", "country"), "intl_tx_count_30d": ("count", F.when(F.col("is_international"), 1)),
        "high_amount_count_30d": ("count", F.when(F.col("amount") > HIGH_AMOUNT, 1))})
    return out.withColumn("avg_amount_30d", half_up_mean_cents("_total", "tx_count_30d")).select(
        "transaction_id", "user_id", "event_at", "amount", *[c for c in VELOCITY_COLUMNS if c.endswith("_30d")])
