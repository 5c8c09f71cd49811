"""Serving and pipeline monitoring over the prediction log and sampled topic offsets.

Windows are tumbling and aligned to the epoch (00:00 UTC); counts are exact.
Thresholds that colour a dashboard panel become a ``status`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.rules import probability_tier, successful_prediction
from riskloom.functions.time import as_timestamp, seconds_between, ts_lit, utc_date

# Upper bounds of the latency histogram, in seconds; a last bucket is unbounded.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]
# Bounds of the cumulative score histogram, as their exact decimal labels.
SCORE_BOUNDS = ["0.0", "0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9", "1.0"]


def successful(predictions: DataFrame) -> DataFrame:
    """Requests that returned a score, client retries included."""
    return predictions.filter(successful_prediction())


def with_tier(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("risk_tier", probability_tier(F.col("fraud_probability")))


def probability_tiers(predictions: DataFrame) -> DataFrame:
    """Each logged probability with its risk tier (0.7 is medium, 0.4 is low)."""
    return with_tier(predictions.filter(F.col("fraud_probability").isNotNull())).select(
        "transaction_id", "predicted_at", "fraud_probability", "risk_tier")


def prediction_rate(predictions: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Successful predictions per window, risk tier and feature source."""
    return (with_tier(successful(predictions))
            .groupBy(F.window("predicted_at", duration).alias("w"), "risk_tier", "feature_source")
            .agg(F.count(F.lit(1)).alias("predictions"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "risk_tier", "feature_source", "predictions"))


def latency_quantiles(predictions: DataFrame, duration: str = "5 minutes",
                      quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """P50, P95 and P99 latency per window, interpolated inside fixed histogram buckets.

    Per window only the cumulative bucket counts are aggregated (one
    ``count_if`` per bound, combined map-side); the quantile is then read
    from them: the first bucket whose cumulative count reaches ``q * n``,
    interpolated linearly from its lower bound (0 for the first). A rank in the
    unbounded bucket gives the highest finite bound.
    """
    seconds = F.col("latency_ms") / 1000.0
    cum = [F.count_if(seconds <= b).alias(f"_c{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    agg = (successful(predictions)
           .groupBy(F.window("predicted_at", duration).alias("w"))
           .agg(*cum, F.count(F.lit(1)).alias("_n")))
    counts = F.array(*[F.col(f"_c{i}") for i in range(len(LATENCY_BOUNDS))], F.col("_n"))
    uppers = F.array(*[F.lit(b) for b in LATENCY_BOUNDS], F.lit(None).cast("double"))
    lowers = F.array(F.lit(0.0), *[F.lit(b) for b in LATENCY_BOUNDS])
    n_buckets = len(LATENCY_BOUNDS) + 1

    def quantile(q: float) -> Column:
        rank = F.lit(q) * F.col("_n")
        idx = F.array_min(F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(n_buckets - 1)),
                        lambda i: F.when(F.element_at(counts, i + 1) >= rank, i)),
            lambda i: i.isNotNull()))
        cum_at = F.element_at(counts, idx + 1)
        below = F.when(idx == 0, F.lit(0)).otherwise(F.element_at(counts, idx))
        lower = F.element_at(lowers, idx + 1)
        upper = F.element_at(uppers, idx + 1)
        inside = lower + (upper - lower) * (rank - below) / (cum_at - below)
        return F.when(idx == n_buckets - 1, F.lit(LATENCY_BOUNDS[-1])).otherwise(inside)

    names = {0.5: "p50", 0.95: "p95", 0.99: "p99"}
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[quantile(q).alias(names.get(q, f"p{q}")) for q in quantiles])


def current_model_version(predictions: DataFrame) -> DataFrame:
    """The version of the latest prediction (ties to the greatest text) and it as a number."""
    latest = (predictions.filter(F.col("model_version").isNotNull())
              .agg(F.max_by("model_version", F.struct("predicted_at", "model_version")).alias("model_version")))
    number = F.col("model_version").try_cast("long")
    return latest.select("model_version",
                         F.when(F.col("model_version").isNull(), F.lit(None).cast("long"))
                         .otherwise(F.coalesce(number, F.lit(0).cast("long"))).alias("version_number"))


def traffic_light(value: Column, red_below: float, green_from: float) -> Column:
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value < red_below, "red").when(value >= green_from, "green").otherwise("yellow"))


def cache_hit_rate(predictions: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Share of predictions served from cached features per window, with a status."""
    agg = (successful(predictions)
           .groupBy(F.window("predicted_at", duration).alias("w"))
           .agg(F.count_if(F.col("feature_source") == "cache").alias("hits"),
                F.count_if(F.col("feature_source") == "fallback").alias("misses")))
    rate = F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("misses")).cast("double"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "hits", "misses", rate.alias("hit_rate"),
                      traffic_light(rate, 0.5, 0.9).alias("status"))


def total_predictions(predictions: DataFrame) -> DataFrame:
    return successful(predictions).agg(F.count(F.lit(1)).alias("total_predictions"))


def high_risk_rate(predictions: DataFrame, duration: str = "1 minute") -> DataFrame:
    """High-tier predictions per window: yellow from 5, red from 20."""
    agg = (with_tier(successful(predictions))
           .groupBy(F.window("predicted_at", duration).alias("w"))
           .agg(F.count_if(F.col("risk_tier") == "high").alias("high_risk")))
    status = (F.when(F.col("high_risk") >= 20, "red").when(F.col("high_risk") >= 5, "yellow")
              .otherwise("green"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "high_risk", status.alias("status"))


def risk_tier_breakdown(predictions: DataFrame) -> DataFrame:
    """Successful predictions per tier: always the three tiers, 0 when absent."""
    one = with_tier(successful(predictions)).agg(
        *[F.count_if(F.col("risk_tier") == t).alias(t) for t in ("high", "medium", "low")])
    return one.selectExpr("stack(3, 'high', high, 'medium', medium, 'low', low) AS (risk_tier, predictions)")


def score_histogram(predictions: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Cumulative score counts per window at each bound, and as per-second rates."""
    window_seconds = _duration_seconds(duration)
    p = F.col("fraud_probability")
    cum = [F.count_if(p <= F.lit(float(b))).alias(f"_b{i}") for i, b in enumerate(SCORE_BOUNDS)]
    agg = (successful(predictions)
           .groupBy(F.window("predicted_at", duration).alias("w"))
           .agg(*cum, F.count(F.lit(1)).alias("_inf")))
    pairs = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_b{i}").alias("c"))
                      for i, b in enumerate(SCORE_BOUNDS)],
                    F.struct(F.lit("+Inf").alias("le"), F.col("_inf").alias("c")))
    return (agg.select(F.col("w.start").alias("window_start"), F.explode(pairs).alias("_p"))
            .select("window_start", F.col("_p.le").alias("le"),
                    F.col("_p.c").alias("cumulative_count"),
                    (F.col("_p.c") / F.lit(float(window_seconds))).alias("per_second")))


def _duration_seconds(duration: str) -> int:
    amount, unit = duration.split()
    unit = unit.rstrip("s")
    return int(amount) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]


def distinct_samples(samples: DataFrame, key: list[str]) -> DataFrame:
    """One sample per key and time: repeated samples are copies."""
    return samples.dropDuplicates(key + ["sampled_at"])


def with_neighbour(samples: DataFrame, key: list[str], columns: list[str], later: bool = False) -> DataFrame:
    """``samples`` plus ``neighbour``, the ``columns`` of the series' sample before (or after) each one.

    Samples are ordered within each day. The first of a day follows the last one of the
    series' day before, which a small table of daily ends carries over. A long history of one busy series is
    thus spread over its days.
    """
    shift, end = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    values, day = F.struct(*columns), utc_date(F.col("sampled_at"))
    dated = samples.withColumn("_day", day)
    ends = dated.groupBy(*key, "_day").agg(end(values, "sampled_at").alias("_end"))
    ends = ends.select(*key, "_day", shift("_end").over(Window.partitionBy(*key).orderBy("_day")).alias("_carried"))
    within = dated.withColumn("_near", shift(values).over(Window.partitionBy(*key, "_day").orderBy("sampled_at")))
    return within.join(ends, [*key, "_day"]).withColumn("neighbour", F.coalesce("_near", "_carried")).drop("_day", "_near", "_carried")


def message_rate(offsets: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Messages and messages per second per topic partition and window.

    Consecutive samples of a partition form pairs; a falling offset is a
    reset, so its increase is the new offset itself. A pair belongs to the
    window of its later sample.
    """
    samples = distinct_samples(offsets, ["topic", "partition"])
    pairs = (with_neighbour(samples, ["topic", "partition"], ["current_offset", "sampled_at"])
             .filter(F.col("neighbour").isNotNull())
             .withColumns({"_prev_offset": F.col("neighbour.current_offset"), "_prev_at": F.col("neighbour.sampled_at")})
             .withColumn("_increase", F.when(F.col("current_offset") >= F.col("_prev_offset"),
                                             F.col("current_offset") - F.col("_prev_offset"))
                         .otherwise(F.col("current_offset")))
             .withColumn("_elapsed", seconds_between(F.col("sampled_at"), F.col("_prev_at"))))
    return (pairs.groupBy("topic", "partition", F.window("sampled_at", duration).alias("w"))
            .agg(F.sum("_increase").cast("long").alias("messages"), F.sum("_elapsed").alias("_secs"))
            .select("topic", "partition", F.col("w.start").alias("window_start"), "messages",
                    F.try_divide(F.col("messages").cast("double"), F.col("_secs")).alias("per_second")))


def latest_per_series(samples: DataFrame, key: list[str], value: str, as_of=None) -> DataFrame:
    """The value of each series' latest sample (at or before ``as_of`` when given)."""
    if as_of is not None:
        samples = samples.filter(F.col("sampled_at") <= ts_lit(as_of))
    return samples.groupBy(*key).agg(F.max_by(value, "sampled_at").alias(value))


def consumer_lag(offsets: DataFrame, commits: DataFrame, as_of=None) -> DataFrame:
    """Head minus committed offset summed over partitions per group and topic, with a status."""
    head = latest_per_series(offsets, ["topic", "partition"], "current_offset", as_of)
    committed = latest_per_series(commits, ["consumer_group", "topic", "partition"], "committed_offset", as_of)
    lag = (committed.join(head, ["topic", "partition"])
           .groupBy("consumer_group", "topic")
           .agg(F.sum(F.col("current_offset") - F.col("committed_offset")).cast("long").alias("lag")))
    status = F.when(F.col("lag") >= 10_000, "red").when(F.col("lag") >= 1_000, "yellow").otherwise("green")
    return lag.withColumn("status", status)


def dlq_depth(offsets: DataFrame, as_of=None, topic: str = "payments.dlq") -> DataFrame:
    """Latest dead-letter offset per partition; red when any message is there."""
    dlq = offsets.filter(F.col("topic") == topic)
    latest = latest_per_series(dlq, ["partition"], "current_offset", as_of)
    return latest.withColumn("status", F.when(F.col("current_offset") >= 1, "red").otherwise("green"))


def active_topics(offsets: DataFrame) -> DataFrame:
    """Distinct topics and distinct topic partitions reporting offsets."""
    return offsets.agg(F.count_distinct("topic").alias("topics"),
                       F.count_distinct("topic", "partition").alias("topic_partitions"))


def consumer_group_partitions(commits: DataFrame) -> DataFrame:
    """Distinct (topic, partition) series per consumer group."""
    return commits.groupBy("consumer_group").agg(F.count_distinct("topic", "partition").alias("partitions"))


def topic_offset_totals(offsets: DataFrame, first, last, step_seconds: int = 3600) -> DataFrame:
    """Per topic and evaluation time: the sum of each partition's latest offset at that time.

    Each sample is current from its time until the partition's next sample,
    so it is routed to the evaluation times inside that span (an as-of join
    written as an explode and an equi-aggregate); the last sample of a
    partition stays current through ``last``.
    """
    first_us = int(as_timestamp(first).timestamp()) * 1_000_000
    last_us = int(as_timestamp(last).timestamp()) * 1_000_000
    step = step_seconds * 1_000_000
    samples = distinct_samples(offsets, ["topic", "partition"])
    spans = (with_neighbour(samples, ["topic", "partition"], ["sampled_at"], later=True)
             .withColumn("_from", F.unix_micros("sampled_at"))
             .withColumn("_until", F.coalesce(F.unix_micros("neighbour.sampled_at"), F.lit(last_us + 1))))
    # Evaluation times t with _from <= t < _until, on the grid first + k * step.
    k_lo = F.greatest(F.ceil((F.col("_from") - F.lit(first_us)) / F.lit(step)), F.lit(0)).cast("long")
    k_hi = F.least(F.ceil((F.col("_until") - F.lit(first_us)) / F.lit(step)) - 1,
                   F.lit((last_us - first_us) // step)).cast("long")
    routed = (spans.withColumn("_lo", k_lo).withColumn("_hi", k_hi)
              .filter(F.col("_lo") <= F.col("_hi"))
              .withColumn("_k", F.explode(F.sequence("_lo", "_hi")))
              .withColumn("at", F.timestamp_micros(F.lit(first_us) + F.col("_k") * F.lit(step))))
    return (routed.groupBy("topic", "at")
            .agg(F.sum("current_offset").cast("long").alias("total_offset")))


def window_counts(df: DataFrame, time_col: str, duration: str, name: str) -> DataFrame:
    return (df.groupBy(F.window(time_col, duration).alias("w"))
            .agg(F.count(F.lit(1)).alias(name))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name))
