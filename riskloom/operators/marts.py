"""Gold layer: the feature mart, hourly metrics, risk profiles and mart merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.rules import half_up_mean_cents
from riskloom.functions.time import ts_lit, utc_hour
from riskloom.operators.velocity import VELOCITY_COLUMNS, user_velocity

FEATURE_MART_COLUMNS = VELOCITY_COLUMNS + ["feature_updated_at"]
RISK_PROFILE_COLUMNS = [c for c in FEATURE_MART_COLUMNS if c != "stddev_amount_30d"] + ["risk_tier"]
HOURLY_COLUMNS = [
    "hour_bucket", "tx_count", "total_amount", "avg_amount", "unique_users",
    "unique_merchants", "intl_count", "high_risk_count", "fraud_rate",
]


def fraud_features(enriched: DataFrame, as_of, days: int = 30) -> DataFrame:
    """User velocity stamped with its refresh time ``feature_updated_at = as_of``."""
    return user_velocity(enriched, as_of, days).withColumn("feature_updated_at", ts_lit(as_of))


def changed_since(velocity: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Users whose ``last_tx_at`` is after the previous mart's latest refresh.

    The previous refresh time is one scalar (a single-row aggregate), applied
    as a literal filter. An empty previous mart counts as a first run and
    keeps every user.
    """
    previous = previous_mart.agg(F.max("feature_updated_at").alias("m")).first()["m"]
    if previous is None:
        return velocity
    return velocity.filter(F.col("last_tx_at") > ts_lit(previous))


def upsert_rows(target: DataFrame, delta: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Rows of ``delta`` plus rows of ``target`` whose key is not in ``delta``.

    Keys compare NULL-safely, so a NULL key part matches itself. Applying the
    same delta twice gives the same result as once.
    """
    key = [key] if isinstance(key, str) else list(key)
    delta = delta.select(*target.columns) if set(delta.columns) == set(target.columns) else delta
    keys = delta.select(*[F.col(k).alias(f"_k_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        c = target[k].eqNullSafe(keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(keys, cond, "left_anti")
    return kept.unionByName(delta)


def align_columns(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Make a stored table follow a changed query's schema.

    Columns the query no longer yields are dropped, new ones are added as
    NULL, and the rest are cast to the query's types.
    """
    present = set(stored.columns)
    return stored.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def hourly_metrics(enriched: DataFrame, fraud_ids: DataFrame | None = None) -> DataFrame:
    """Metrics per UTC hour over all history.

    ``fraud_ids`` holds the ids whose effective label is fraud (one row per
    id). Without it the fraud rate is 0.0. Frauds are counted apart, from the few
    payments with such an id, so the others never shuffle by id. Amounts are
    summed without currency conversion.
    """
    rows = enriched.filter(F.col("event_at").isNotNull())
    hour = utc_hour(F.col("event_at")).alias("hour_bucket")
    hourly = rows.groupBy(hour).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("amount").alias("_amount_sum"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.count_if(F.col("is_international")).alias("intl_count"),
        F.count_if(F.col("amount_risk_tier") == "high").alias("high_risk_count"))
    if fraud_ids is None:
        hourly = hourly.withColumn("_frauds", F.lit(0))
    else:
        frauds = rows.join(fraud_ids.select("transaction_id"), "transaction_id", "left_semi")
        hourly = hourly.join(frauds.groupBy(hour).agg(F.count(F.lit(1)).alias("_frauds")), "hour_bucket", "left")
    return (hourly.withColumn("avg_amount", half_up_mean_cents("_amount_sum", "tx_count"))
            .withColumn("fraud_rate", (F.coalesce("_frauds", F.lit(0)) / F.col("tx_count")).cast("double"))
            .select(*HOURLY_COLUMNS))


def top_rows(df: DataFrame, n: int | None, order: Sequence, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own best ``n``), so only ``n`` rows per task reach the final merge; the
    position window then runs over those ``n`` rows alone.
    """
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_hours(hourly: DataFrame, n: int | None = 24) -> DataFrame:
    """The newest ``n`` hourly rows, newest first, with position 1 for the newest."""
    return top_rows(hourly, n, [F.col("hour_bucket").desc()])


def user_risk_profiles(features: DataFrame, ratio: str = "real") -> DataFrame:
    """Rule-based risk tier per user.

    ``ratio="real"`` divides international by total payments as real numbers;
    ``ratio="integer"`` divides whole numbers with the remainder dropped, which
    is 1 only when every payment is international. Ties at a bound fall to the
    lower tier.
    """
    if ratio == "real":
        r = F.try_divide(F.col("intl_tx_count_30d").cast("double"), F.col("tx_count_30d").cast("double"))
    elif ratio == "integer":
        r = F.when(F.col("tx_count_30d") != 0,
                   F.expr("intl_tx_count_30d div tx_count_30d")).cast("double")
    else:
        raise ValueError(f"ratio must be 'real' or 'integer', not {ratio!r}")
    countries, devices, high = (F.col("unique_countries_30d"), F.col("unique_devices_30d"),
                                F.col("high_amount_count_30d"))
    tier = (F.when((countries > 3) | (devices > 5) | (r > 0.5) | (high > 5), "high")
            .when((devices > 2) | (r > 0.2) | (high > 2), "medium")
            .otherwise("low"))
    return features.withColumn("risk_tier", tier).select(*RISK_PROFILE_COLUMNS)
