"""Reference SQL (DuckDB dialect) stating what the monitoring, alert and evaluation jobs return."""

from riskloom.jobs.marts_sql import EFFECTIVE_LABELS_CTE


def _bucket(col: str, seconds: int) -> str:
    """Start of the epoch-aligned window of ``seconds`` holding ``col``, as naive UTC."""
    step = seconds * 1_000_000
    return f"make_timestamp((epoch_us({col}) // {step}) * {step})"


def _window_end(col: str, seconds: int) -> str:
    step = seconds * 1_000_000
    return f"make_timestamp((epoch_us({col}) // {step}) * {step} + {step})"


_TIER = ("CASE WHEN fraud_probability > 0.7 THEN 'high' WHEN fraud_probability > 0.4 THEN 'medium' "
         "ELSE 'low' END")

SUCCESSFUL_CTE = f"""
ok AS (
    SELECT *, {_TIER} AS risk_tier FROM predictions
    WHERE status_code = 200 AND fraud_probability IS NOT NULL
)"""

FIRST_WINS_CTE = """
first_wins AS (
    SELECT transaction_id, user_id, fraud_probability, model_version, latency_ms,
           predicted_at AT TIME ZONE 'UTC' AS predicted_at, feature_source
    FROM predictions
    WHERE status_code = 200 AND fraud_probability IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY predicted_at, latency_ms, fraud_probability, user_id NULLS LAST,
                 model_version NULLS LAST, feature_source NULLS LAST) = 1
)"""

LOG_PREDICTIONS_FIRST_WINS_SQL = f"WITH {FIRST_WINS_CTE} SELECT * FROM first_wins"

PROBABILITY_TIERS_SQL = f"""
SELECT transaction_id, predicted_at AT TIME ZONE 'UTC' AS predicted_at, fraud_probability, {_TIER} AS risk_tier
FROM predictions WHERE fraud_probability IS NOT NULL"""

PREDICTION_RATE_SQL = f"""WITH {SUCCESSFUL_CTE}
SELECT {_bucket('predicted_at', 60)} AS window_start, {_window_end('predicted_at', 60)} AS window_end,
       risk_tier, feature_source, count(*) AS predictions
FROM ok GROUP BY ALL"""

_LAT_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]


def _latency_quantile(q: float) -> str:
    cum = [f"c{i}" for i in range(len(_LAT_BOUNDS))] + ["n"]
    lowers = [0.0] + _LAT_BOUNDS
    cases = []
    for i, c in enumerate(cum):
        below = "0" if i == 0 else cum[i - 1]
        if i == len(_LAT_BOUNDS):
            value = str(_LAT_BOUNDS[-1])
        else:
            lo, up = lowers[i], _LAT_BOUNDS[i]
            value = f"{lo} + ({up} - {lo}) * ({q} * n - {below}) / ({c} - {below})"
        cases.append(f"WHEN {c} >= {q} * n THEN {value}")
    return "CASE " + " ".join(cases) + " END"


LATENCY_QUANTILES_SQL = f"""WITH {SUCCESSFUL_CTE},
agg AS (
    SELECT {_bucket('predicted_at', 300)} AS window_start, {_window_end('predicted_at', 300)} AS window_end,
           {', '.join(f'count(*) FILTER (WHERE latency_ms / 1000.0 <= {b}) AS c{i}'
                      for i, b in enumerate(_LAT_BOUNDS))},
           count(*) AS n
    FROM ok GROUP BY ALL
)
SELECT window_start, window_end, {_latency_quantile(0.5)} AS p50, {_latency_quantile(0.95)} AS p95,
       {_latency_quantile(0.99)} AS p99
FROM agg"""

CURRENT_MODEL_VERSION_SQL = """
WITH latest AS (
    SELECT max_by(model_version, (epoch_us(predicted_at), model_version)) AS model_version
    FROM predictions WHERE model_version IS NOT NULL
)
SELECT model_version,
       CASE WHEN model_version IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(model_version AS BIGINT), 0) END AS version_number
FROM latest"""

CACHE_HIT_RATE_SQL = f"""WITH {SUCCESSFUL_CTE},
agg AS (
    SELECT {_bucket('predicted_at', 300)} AS window_start, {_window_end('predicted_at', 300)} AS window_end,
           count(*) FILTER (WHERE feature_source = 'cache') AS hits,
           count(*) FILTER (WHERE feature_source = 'fallback') AS misses
    FROM ok GROUP BY ALL
)
SELECT window_start, window_end, hits, misses,
       CASE WHEN hits + misses = 0 THEN NULL ELSE CAST(hits AS DOUBLE) / (hits + misses) END AS hit_rate,
       CASE WHEN hits + misses = 0 THEN NULL
            WHEN CAST(hits AS DOUBLE) / (hits + misses) < 0.5 THEN 'red'
            WHEN CAST(hits AS DOUBLE) / (hits + misses) >= 0.9 THEN 'green' ELSE 'yellow' END AS status
FROM agg"""

TOTAL_PREDICTIONS_SQL = f"WITH {SUCCESSFUL_CTE} SELECT count(*) AS total_predictions FROM ok"

HIGH_RISK_RATE_SQL = f"""WITH {SUCCESSFUL_CTE},
agg AS (
    SELECT {_bucket('predicted_at', 60)} AS window_start, {_window_end('predicted_at', 60)} AS window_end,
           count(*) FILTER (WHERE risk_tier = 'high') AS high_risk
    FROM ok GROUP BY ALL
)
SELECT window_start, window_end, high_risk,
       CASE WHEN high_risk >= 20 THEN 'red' WHEN high_risk >= 5 THEN 'yellow' ELSE 'green' END AS status
FROM agg"""

RISK_TIER_BREAKDOWN_SQL = f"""WITH {SUCCESSFUL_CTE}
SELECT t.risk_tier, count(ok.risk_tier) AS predictions
FROM (VALUES ('high'), ('medium'), ('low')) t(risk_tier) LEFT JOIN ok ON ok.risk_tier = t.risk_tier
GROUP BY t.risk_tier"""

_SCORE_BOUNDS = ["0.0", "0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9", "1.0"]

SCORE_HISTOGRAM_SQL = f"""WITH {SUCCESSFUL_CTE},
bounds AS (SELECT * FROM (VALUES {', '.join(f"('{b}', {i})" for i, b in enumerate(_SCORE_BOUNDS))},
                                 ('+Inf', {len(_SCORE_BOUNDS)})) t(le, i))
SELECT {_bucket('ok.predicted_at', 300)} AS window_start, b.le,
       count(*) FILTER (WHERE b.le = '+Inf' OR ok.fraud_probability <= TRY_CAST(b.le AS DOUBLE))
           AS cumulative_count,
       count(*) FILTER (WHERE b.le = '+Inf' OR ok.fraud_probability <= TRY_CAST(b.le AS DOUBLE)) / 300.0
           AS per_second
FROM ok, bounds b
GROUP BY ALL"""

_SAMPLES = """
samples AS (
    SELECT DISTINCT topic, partition, sampled_at AT TIME ZONE 'UTC' AS sampled_at, current_offset
    FROM topic_offsets
)"""

MESSAGE_RATE_SQL = f"""WITH {_SAMPLES},
pairs AS (
    SELECT topic, partition, sampled_at,
           CASE WHEN current_offset >= lag(current_offset) OVER w
                THEN current_offset - lag(current_offset) OVER w ELSE current_offset END AS inc,
           (epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER w)) / 1e6 AS elapsed
    FROM samples
    WINDOW w AS (PARTITION BY topic, partition ORDER BY sampled_at)
    QUALIFY lag(sampled_at) OVER w IS NOT NULL
)
SELECT topic, partition, {_bucket('sampled_at', 60)} AS window_start,
       CAST(sum(inc) AS BIGINT) AS messages, sum(inc) / sum(elapsed) AS per_second
FROM pairs GROUP BY ALL"""

_LATEST_BEFORE = """
head AS (
    SELECT topic, partition, arg_max(current_offset, sampled_at) AS current_offset
    FROM topic_offsets WHERE sampled_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00' GROUP BY ALL
),
committed AS (
    SELECT consumer_group, topic, partition, arg_max(committed_offset, sampled_at) AS committed_offset
    FROM consumer_commits WHERE sampled_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00' GROUP BY ALL
)"""

CONSUMER_LAG_SQL = f"""WITH {_LATEST_BEFORE},
lag AS (
    SELECT c.consumer_group, c.topic, CAST(sum(h.current_offset - c.committed_offset) AS BIGINT) AS lag
    FROM committed c JOIN head h ON c.topic = h.topic AND c.partition = h.partition
    GROUP BY ALL
)
SELECT consumer_group, topic, lag,
       CASE WHEN lag >= 10000 THEN 'red' WHEN lag >= 1000 THEN 'yellow' ELSE 'green' END AS status
FROM lag"""

DLQ_DEPTH_SQL = """
SELECT partition, arg_max(current_offset, sampled_at) AS current_offset,
       CASE WHEN arg_max(current_offset, sampled_at) >= 1 THEN 'red' ELSE 'green' END AS status
FROM topic_offsets
WHERE topic = 'payments.dlq' AND sampled_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY partition"""

ACTIVE_TOPICS_SQL = """
SELECT count(DISTINCT topic) AS topics,
       (SELECT count(*) FROM (SELECT DISTINCT topic, partition FROM topic_offsets
                              WHERE topic IS NOT NULL AND partition IS NOT NULL)) AS topic_partitions
FROM topic_offsets"""

CONSUMER_GROUP_PARTITIONS_SQL = """
SELECT consumer_group, count(DISTINCT (topic, partition)) AS partitions
FROM consumer_commits GROUP BY consumer_group"""

TOPIC_OFFSET_TOTALS_SQL = f"""WITH {_SAMPLES},
times AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01 01:00:00', TIMESTAMP '2026-03-31 00:00:00',
                                        INTERVAL 1 HOUR)) AS "at"),
latest AS (
    SELECT s.topic, s.partition, t."at", arg_max(s.current_offset, s.sampled_at) AS current_offset
    FROM times t JOIN samples s ON s.sampled_at <= t."at"
    GROUP BY ALL
)
SELECT topic, "at", CAST(sum(current_offset) AS BIGINT) AS total_offset FROM latest GROUP BY ALL"""

DLQ_ALERT_SQL = f"""
SELECT {_bucket('"timestamp"', 300)} AS window_start, {_window_end('"timestamp"', 300)} AS window_end,
       count(*) AS dead_letters
FROM dead_letters GROUP BY ALL"""

ERROR_RATE_ALERT_SQL = f"""
SELECT {_bucket('predicted_at', 300)} AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status_code <> 200) AS failed,
       CAST(count(*) FILTER (WHERE status_code <> 200) AS DOUBLE) / count(*) AS error_rate
FROM predictions GROUP BY ALL
HAVING CAST(count(*) FILTER (WHERE status_code <> 200) AS DOUBLE) / count(*) > 0.01"""

FRAUD_SPIKE_ALERT_SQL = f"""WITH {SUCCESSFUL_CTE},
daily AS (
    SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) FILTER (WHERE risk_tier = 'high') AS high, count(*) AS total
    FROM ok GROUP BY ALL
),
scored AS (
    SELECT d.day, CAST(d.high AS DOUBLE) / d.total AS high_share,
           (SELECT CAST(sum(b.high) AS DOUBLE) / sum(b.total) FROM daily b
            WHERE b.day BETWEEN d.day - 7 AND d.day - 1) AS baseline_share,
           (SELECT sum(b.total) FROM daily b WHERE b.day BETWEEN d.day - 7 AND d.day - 1) AS baseline_rows
    FROM daily d
)
SELECT day, high_share, baseline_share FROM scored
WHERE baseline_rows > 0 AND high_share > 2 * baseline_share"""

LATE_ARRIVAL_STATS_SQL = """
WITH rows AS (
    SELECT CAST(make_timestamp(CAST(floor(event_time / 86400000.0) AS BIGINT) * 86400000000) AS DATE)
               AS event_date,
           (epoch_us(kafka_ts) - event_time * 1000) / 1e6 AS delay
    FROM landed_payments WHERE event_time > 0
)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE delay > 600) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows, max(delay) AS max_delay_seconds
FROM rows GROUP BY event_date"""

_SCORED = f"""{EFFECTIVE_LABELS_CTE}, {FIRST_WINS_CTE},
scored AS (
    SELECT p.fraud_probability AS score, e.is_fraud AS label
    FROM first_wins p JOIN effective e ON p.transaction_id = e.transaction_id
)"""

_AUC = """
pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
    FROM (SELECT score FROM scored WHERE label = 1) p, (SELECT score FROM scored WHERE label <> 1) n
),
sizes AS (
    SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1) AS negatives,
           count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
           count(*) FILTER (WHERE score > 0.5) AS pp, count(*) AS rows
    FROM scored
)"""

ROC_AUC_SQL = f"""WITH {_SCORED}, {_AUC}
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc,
       positives, negatives
FROM pairs, sizes"""

EVALUATION_REPORT_SQL = f"""WITH {_SCORED}, {_AUC}
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc,
       CASE WHEN pp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / pp END AS precision,
       CASE WHEN positives = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / positives END AS recall,
       rows,
       coalesce(CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END >= 0.9,
                false) AS promote
FROM pairs, sizes"""

SCORE_CALIBRATION_SQL = f"""WITH {_SCORED}
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS frauds, avg(score) AS mean_score,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS fraud_share
FROM scored GROUP BY ALL"""

LIVE_MODEL_PERFORMANCE_SQL = f"""WITH {FIRST_WINS_CTE}, {EFFECTIVE_LABELS_CTE},
counts AS (
    SELECT model_version, CAST(predicted_at AS DATE) AS prediction_date, count(*) AS predictions, count(is_fraud) AS labelled,
           count(*) FILTER (WHERE fraud_probability > 0.5 AND is_fraud = 1) AS caught,
           count(*) FILTER (WHERE fraud_probability > 0.5 AND is_fraud = 0) AS false_alarms,
           count(*) FILTER (WHERE fraud_probability <= 0.5 AND is_fraud = 1) AS missed
    FROM first_wins LEFT JOIN effective USING (transaction_id) GROUP BY ALL)
SELECT *, coalesce(caught / nullif(caught + false_alarms, 0), 0) AS precision, coalesce(caught / nullif(caught + missed, 0), 0) AS recall
FROM counts"""
