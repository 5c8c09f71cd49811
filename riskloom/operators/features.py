"""The online feature snapshot, payload parsing, lookups with fallback, and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.jsontext import is_json_object, parse_object
from riskloom.functions.time import ts_lit
from riskloom.sources.schemas import FEATURE_NAMES

KEY_PREFIX = "user_features:"
DEFAULT_TTL_SECONDS = 86_400
# Values served when a user has no live entry: one device and one country.
FALLBACK_VALUES = {name: 0.0 for name in FEATURE_NAMES} | {
    "unique_devices_30d": 1.0, "unique_countries_30d": 1.0}

_PAYLOAD_NUM = T.StructType([T.StructField(n, T.DoubleType()) for n in FEATURE_NAMES])


def feature_snapshot(features: DataFrame, as_of, ttl: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """One cache entry per user: key, JSON of the eight features as doubles, write and expiry time.

    NULL features are written as 0.0, so readers never see a null member.
    """
    payload = F.to_json(F.struct(*[
        F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in FEATURE_NAMES]))
    written = ts_lit(as_of)
    return features.select(
        F.concat(F.lit(KEY_PREFIX), F.col("user_id")).alias("cache_key"),
        payload.alias("payload"),
        written.alias("written_at"),
        (written + F.make_dt_interval(secs=F.lit(ttl))).alias("expires_at"))


def parse_payload_values(payload: Column) -> list[Column]:
    """The eight members as doubles: 0.0 when missing, null or not a number."""
    nums = parse_object(payload, _PAYLOAD_NUM)
    return [F.coalesce(nums[n], F.lit(0.0)).alias(n) for n in FEATURE_NAMES]


def parse_feature_payloads(cache: DataFrame) -> DataFrame:
    """Each cache row with ``parsed`` and the eight values (NULL when unparsed)."""
    parsed = is_json_object(F.col("payload"))
    values = parse_payload_values(F.col("payload"))
    return cache.select("cache_key", "written_at", parsed.alias("parsed"),
                        *[F.when(parsed, v).alias(n) for v, n in zip(values, FEATURE_NAMES)])


def latest_entries(cache: DataFrame, as_of) -> DataFrame:
    """Per key, the entry with the latest write at or before ``as_of``.

    Ties on the write time go to the greatest payload text (NULL lowest):
    ``max`` over (written_at, payload) orders NULL below any text, and the
    aggregate combines map-side for keys written many times.
    """
    return (cache.filter(F.col("written_at") <= ts_lit(as_of))
            .groupBy("cache_key")
            .agg(F.max(F.struct("written_at", "payload", "ttl_seconds")).alias("_e"))
            .select("cache_key", F.col("_e.written_at").alias("written_at"),
                    F.col("_e.payload").alias("payload"), F.col("_e.ttl_seconds").alias("ttl_seconds")))


def lookup_features(users: DataFrame, cache: DataFrame, as_of) -> DataFrame:
    """Each user's online features at ``as_of``, or the fallback values.

    An entry is live when its expiry is after ``as_of`` and its payload is a
    JSON object; live entries give ``feature_source='cache'``, everything
    else 'fallback'. The user list joins the per-key latest entries on the
    exact key, so each user gets one row.
    """
    entries = latest_entries(cache, as_of)
    live = ((F.col("written_at") + F.make_dt_interval(secs=F.col("ttl_seconds"))) > ts_lit(as_of)) \
        & is_json_object(F.col("payload"))
    keyed = users.select("user_id").withColumn("cache_key", F.concat(F.lit(KEY_PREFIX), F.col("user_id")))
    joined = keyed.join(entries, "cache_key", "left").withColumn("_live", F.coalesce(live, F.lit(False)))
    values = parse_payload_values(F.col("payload"))
    return joined.select(
        "user_id",
        F.when(F.col("_live"), "cache").otherwise("fallback").alias("feature_source"),
        *[F.when(F.col("_live"), v).otherwise(F.lit(FALLBACK_VALUES[n])).alias(n)
          for v, n in zip(values, FEATURE_NAMES)])


def feature_array(tx_count: Column, avg: Column, stddev: Column, max_amount: Column, devices: Column,
                  countries: Column, intl: Column, high: Column) -> Column:
    """The model's eight-number vector.

    In order: count, average, stddev (NULL as 0), maximum, devices,
    countries, international and high-amount counts each divided by
    max(count, 1). Any other NULL reads as 0, so no element is NULL or NaN.
    """
    def d(c: Column) -> Column:
        v = c.cast("double")
        return F.when(F.isnan(v) | v.isNull(), F.lit(0.0)).otherwise(v)

    denominator = F.greatest(d(tx_count), F.lit(1.0))
    return F.array(d(tx_count), d(avg), d(stddev), d(max_amount), d(devices), d(countries),
                   d(intl) / denominator, d(high) / denominator)


def feature_vectors(features: DataFrame) -> DataFrame:
    """``user_id`` and ``features`` from rows carrying the eight raw feature columns."""
    return features.select("user_id", feature_array(*[F.col(n) for n in FEATURE_NAMES]).alias("features"))
