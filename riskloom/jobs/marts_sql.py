"""Reference SQL (DuckDB dialect) stating what the mart jobs return.

Each constant is one self-contained query over the stored tables registered
as views under their own names. Tests run it next to the Spark job and
compare the rows. Timestamps come out as naive UTC values.
"""

AS_OF_SQL = "TIMESTAMP '2026-03-31 00:00:00'"
PREVIOUS_SQL = "TIMESTAMP '2026-03-29 00:00:00'"

STAGED_CTE = """
staged AS (
    SELECT transaction_id, user_id,
           CAST(amount AS DECIMAL(18,2)) AS amount,
           upper(currency) AS currency, merchant_id,
           lower(trim(merchant_name, ' ' || chr(9))) AS merchant_name,
           upper(country) AS country, city, device_id, device_type,
           make_timestamp(CAST(trunc(event_time / 1000) AS BIGINT) * 1000000) AS event_at,
           is_international,
           CAST(make_timestamp(CAST(trunc(event_time / 1000) AS BIGINT) * 1000000) AS DATE) AS event_date,
           loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM landed_payments
    WHERE transaction_id IS NOT NULL AND amount > 0 AND isfinite(amount)
)"""

ENRICHED_CTE = STAGED_CTE + """,
enriched AS (
    SELECT s.*,
           coalesce(m.category, 'unknown') AS merchant_category,
           coalesce(m.risk_tier, 'medium') AS merchant_risk_tier,
           CASE WHEN s.amount > 2000 THEN 'high' WHEN s.amount > 500 THEN 'medium' ELSE 'low' END
               AS amount_risk_tier,
           coalesce(s.is_international AND s.amount > 500, false) AS is_high_risk_international
    FROM staged s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
)"""

# Half-up cents of a mean of positive decimal amounts, exactly.
_AVG_CENTS = ("CAST(CAST((2 * CAST(sum({col}) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS BIGINT)"
              " / 100.0 AS DECIMAL(18,2))")

def _velocity_aggs(p: str = "") -> str:
    """The velocity aggregates over columns prefixed with ``p``."""
    return f"""
           count(*) AS tx_count_30d,
           {_AVG_CENTS.format(col=p + 'amount')} AS avg_amount_30d,
           stddev_samp(CAST({p}amount AS DOUBLE)) AS stddev_amount_30d,
           max({p}amount) AS max_amount_30d,
           count(DISTINCT {p}device_id) AS unique_devices_30d,
           count(DISTINCT {p}country) AS unique_countries_30d,
           count(*) FILTER (WHERE {p}is_international) AS intl_tx_count_30d,
           count(*) FILTER (WHERE {p}amount > 2000) AS high_amount_count_30d,
           max({p}event_at) AS last_tx_at"""


def _velocity_cte(name: str, as_of: str, days: int = 30) -> str:
    return f"""
{name} AS (
    SELECT user_id,{_velocity_aggs()}
    FROM enriched
    WHERE user_id IS NOT NULL
      AND event_at BETWEEN {as_of} - INTERVAL {days} DAY AND {as_of}
    GROUP BY user_id
)"""


_PROFILE_COLUMNS = ("user_id, tx_count_30d, avg_amount_30d, max_amount_30d, unique_devices_30d, "
                    "unique_countries_30d, intl_tx_count_30d, high_amount_count_30d, last_tx_at, "
                    "feature_updated_at")


def _tier(ratio: str) -> str:
    return f"""CASE
        WHEN unique_countries_30d > 3 OR unique_devices_30d > 5 OR {ratio} > 0.5
             OR high_amount_count_30d > 5 THEN 'high'
        WHEN unique_devices_30d > 2 OR {ratio} > 0.2 OR high_amount_count_30d > 2 THEN 'medium'
        ELSE 'low' END"""


REAL_RATIO = "CAST(intl_tx_count_30d AS DOUBLE) / tx_count_30d"
INTEGER_RATIO = "(intl_tx_count_30d // tx_count_30d)"

LOAD_MERCHANT_DIMENSION_SQL = "SELECT merchant_id, merchant_name, category, risk_tier FROM merchants"

STAGE_TRANSACTIONS_SQL = f"WITH {STAGED_CTE} SELECT * FROM staged"

ENRICH_TRANSACTIONS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

RECENT_TRANSACTIONS_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched
WHERE event_at BETWEEN {AS_OF_SQL} - INTERVAL 30 DAY AND {AS_OF_SQL}"""

USER_VELOCITY_SQL = f"WITH {ENRICHED_CTE}, {_velocity_cte('velocity', AS_OF_SQL)} SELECT * FROM velocity"

FRAUD_FEATURES_MART_SQL = f"""WITH {ENRICHED_CTE}, {_velocity_cte('velocity', AS_OF_SQL)}
SELECT *, {AS_OF_SQL} AS feature_updated_at FROM velocity"""

_CHANGED_CTES = f"""{ENRICHED_CTE}, {_velocity_cte('velocity', AS_OF_SQL)},
{_velocity_cte('previous_velocity', PREVIOUS_SQL)},
previous_mart AS (SELECT *, {PREVIOUS_SQL} AS feature_updated_at FROM previous_velocity),
changed AS (
    SELECT v.* FROM velocity v
    WHERE (SELECT max(feature_updated_at) FROM previous_mart) IS NULL
       OR v.last_tx_at > (SELECT max(feature_updated_at) FROM previous_mart)
),
slice AS (SELECT *, {AS_OF_SQL} AS feature_updated_at FROM changed)"""

CHANGED_USERS_SINCE_SQL = f"WITH {_CHANGED_CTES} SELECT * FROM changed"

UPSERT_MART_ROWS_SQL = f"""WITH {_CHANGED_CTES}
SELECT * FROM slice
UNION ALL
SELECT * FROM previous_mart WHERE user_id NOT IN (SELECT user_id FROM slice)"""

APPEND_MART_ROWS_SQL = f"""WITH {_CHANGED_CTES}
SELECT * FROM previous_mart
UNION ALL
SELECT * FROM slice"""

SYNC_MART_COLUMNS_SQL = f"""WITH {_CHANGED_CTES}
SELECT * FROM slice
UNION ALL
SELECT user_id, tx_count_30d, avg_amount_30d, CAST(NULL AS DOUBLE) AS stddev_amount_30d,
       max_amount_30d, unique_devices_30d, unique_countries_30d, intl_tx_count_30d,
       high_amount_count_30d, last_tx_at, feature_updated_at
FROM previous_mart WHERE user_id NOT IN (SELECT user_id FROM slice)"""

_PROFILES_CTE = f"""{ENRICHED_CTE}, {_velocity_cte('velocity', AS_OF_SQL)},
mart AS (SELECT *, {AS_OF_SQL} AS feature_updated_at FROM velocity),
profiles AS (SELECT {_PROFILE_COLUMNS}, {_tier(REAL_RATIO)} AS risk_tier FROM mart)"""

USER_RISK_PROFILES_SQL = f"WITH {_PROFILES_CTE} SELECT * FROM profiles"

USER_RISK_PROFILES_INTEGER_RATIO_SQL = f"""WITH {ENRICHED_CTE}, {_velocity_cte('velocity', AS_OF_SQL)},
mart AS (SELECT *, {AS_OF_SQL} AS feature_updated_at FROM velocity)
SELECT {_PROFILE_COLUMNS}, {_tier(INTEGER_RATIO)} AS risk_tier FROM mart"""

EFFECTIVE_LABELS_CTE = """
effective AS (
    SELECT transaction_id,
           CAST(arg_max(is_fraud, epoch_us(labeled_at) * 2 + is_fraud) AS INTEGER) AS is_fraud,
           max(labeled_at) AT TIME ZONE 'UTC' AS labeled_at,
           count(*) AS label_count
    FROM fraud_labels GROUP BY transaction_id
)"""

_HOURLY_CTE = f"""{ENRICHED_CTE}, {EFFECTIVE_LABELS_CTE},
hourly AS (
    SELECT date_trunc('hour', e.event_at) AS hour_bucket,
           count(*) AS tx_count,
           CAST(sum(e.amount) AS DECIMAL(38,2)) AS total_amount,
           {_AVG_CENTS.format(col='e.amount')} AS avg_amount,
           count(DISTINCT e.user_id) AS unique_users,
           count(DISTINCT e.merchant_id) AS unique_merchants,
           count(*) FILTER (WHERE e.is_international) AS intl_count,
           count(*) FILTER (WHERE e.amount_risk_tier = 'high') AS high_risk_count,
           CAST(count(*) FILTER (WHERE f.is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate
    FROM enriched e LEFT JOIN effective f ON e.transaction_id = f.transaction_id
    WHERE e.event_at IS NOT NULL
    GROUP BY 1
)"""

HOURLY_METRICS_SQL = f"WITH {_HOURLY_CTE} SELECT * FROM hourly"

REFRESH_CHANGED_HOURS_SQL = f"""WITH
landed_payments AS (SELECT * FROM main.landed_payments WHERE loaded_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'),
fraud_labels AS (SELECT * FROM main.fraud_labels WHERE labeled_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'),
{_HOURLY_CTE},
hours AS (SELECT transaction_id, date_trunc('hour', make_timestamp((event_time // 1000) * 1000000)) AS hour_bucket, loaded_at
          FROM landed_payments WHERE transaction_id IS NOT NULL AND amount > 0 AND isfinite(amount)),
news AS (SELECT hour_bucket, loaded_at AS news_at FROM hours
         UNION ALL SELECT hour_bucket, labeled_at FROM hours JOIN fraud_labels USING (transaction_id)),
latest AS (SELECT hour_bucket, epoch(max(news_at)) AS last_news FROM news GROUP BY 1)
SELECT hourly.*, make_timestamp(CAST(greatest(epoch(TIMESTAMP '2026-03-30 22:00:00'), ceil(last_news / 900) * 900) AS BIGINT) * 1000000) AS refreshed_at
FROM hourly JOIN latest USING (hour_bucket)"""

LATEST_HOURS_SQL = f"""WITH {_HOURLY_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY hour_bucket DESC) AS INTEGER) AS position
FROM hourly ORDER BY hour_bucket DESC LIMIT 24"""

TRANSACTION_OVERVIEW_SQL = f"""WITH {_HOURLY_CTE}
SELECT CAST(hour_bucket AS DATE) AS day, CAST(sum(tx_count) AS BIGINT) AS tx_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(sum(intl_count) AS DOUBLE) / sum(tx_count) AS intl_share
FROM hourly GROUP BY 1"""

FRAUD_ANALYTICS_BY_TIER_SQL = f"""WITH {_PROFILES_CTE}
SELECT risk_tier, count(*) AS users, CAST(sum(tx_count_30d) AS BIGINT) AS transactions,
       CAST(sum(intl_tx_count_30d) AS BIGINT) AS international,
       CAST(sum(high_amount_count_30d) AS BIGINT) AS high_amount
FROM profiles GROUP BY risk_tier"""

RISK_FEED_SQL = f"""WITH {_PROFILES_CTE}
SELECT user_id, last_tx_at, tx_count_30d, unique_countries_30d, unique_devices_30d,
       CAST(row_number() OVER (ORDER BY last_tx_at DESC, user_id) AS INTEGER) AS position
FROM profiles WHERE risk_tier = 'high'
ORDER BY last_tx_at DESC, user_id LIMIT 50"""

ROLLING_USER_AMOUNTS_SQL = f"""WITH {ENRICHED_CTE},
base AS (SELECT transaction_id, user_id, event_at, amount FROM enriched
         WHERE user_id IS NOT NULL AND event_at IS NOT NULL)
SELECT transaction_id, user_id, event_at, amount,
       count(*) OVER w AS tx_count_1d,
       CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS amount_sum_1d
FROM base
WINDOW w AS (PARTITION BY user_id ORDER BY event_at
             RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW)"""

PAYMENT_TIME_FEATURES_SQL = f"""WITH {ENRICHED_CTE},
base AS (SELECT row_number() OVER () AS n, * FROM enriched WHERE user_id IS NOT NULL AND event_at IS NOT NULL),
features AS (
    SELECT p.n,{_velocity_aggs('e.')}
    FROM base p JOIN base e ON e.user_id = p.user_id AND e.event_at BETWEEN p.event_at - INTERVAL 30 DAY AND p.event_at
    GROUP BY p.n)
SELECT b.transaction_id, b.user_id, b.event_at, b.amount, f.* EXCLUDE (n, last_tx_at)
FROM base b JOIN features f USING (n)"""

DAILY_FEATURE_BACKFILL_SQL = f"""WITH {ENRICHED_CTE},
days AS (SELECT CAST(d AS DATE) AS as_of_date
         FROM range(DATE '2026-03-02', DATE '2026-04-01', INTERVAL 1 DAY) t(d))
SELECT d.as_of_date, e.user_id,{_velocity_aggs('e.')}
FROM days d JOIN enriched e
  ON e.event_at BETWEEN CAST(d.as_of_date AS TIMESTAMP) - INTERVAL 30 DAY AND CAST(d.as_of_date AS TIMESTAMP)
WHERE e.user_id IS NOT NULL
GROUP BY d.as_of_date, e.user_id"""

EFFECTIVE_FRAUD_LABELS_SQL = f"WITH {EFFECTIVE_LABELS_CTE} SELECT * FROM effective"

MERCHANT_FRAUD_RATES_SQL = f"""WITH {ENRICHED_CTE}, {EFFECTIVE_LABELS_CTE},
ids AS (SELECT DISTINCT merchant_category, transaction_id FROM enriched)
SELECT i.merchant_category, count(*) AS transactions,
       count(f.is_fraud) AS labelled_transactions,
       count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_transactions,
       CASE WHEN count(f.is_fraud) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.is_fraud = 1) AS DOUBLE) / count(f.is_fraud) END AS fraud_rate
FROM ids i LEFT JOIN effective f ON i.transaction_id = f.transaction_id
GROUP BY i.merchant_category"""

RISK_TIER_FRAUD_OUTCOMES_SQL = f"""WITH {_PROFILES_CTE}, {EFFECTIVE_LABELS_CTE},
outcomes AS (
    SELECT s.user_id, max(f.is_fraud) AS is_fraud
    FROM staged s JOIN effective f ON s.transaction_id = f.transaction_id
    WHERE s.user_id IS NOT NULL GROUP BY s.user_id
)
SELECT p.risk_tier, count(*) AS users, count(o.is_fraud) AS labelled_users,
       count(*) FILTER (WHERE o.is_fraud = 1) AS fraud_users,
       CASE WHEN count(o.is_fraud) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE o.is_fraud = 1) AS DOUBLE) / count(o.is_fraud) END AS fraud_share
FROM profiles p LEFT JOIN outcomes o ON p.user_id = o.user_id
GROUP BY p.risk_tier"""

MERCHANT_VELOCITY_SQL = f"""
WITH paid AS (
    SELECT merchant_id, date_trunc('hour', event_at) AS paid_hour, count(*) AS n, sum(amount) AS total
    FROM ({STAGE_TRANSACTIONS_SQL}) WHERE merchant_id IS NOT NULL AND event_at < TIMESTAMP '2026-03-31 00:00:00' GROUP BY ALL)
SELECT paid_hour + ago * INTERVAL 1 HOUR AS hour_bucket, merchant_id,
       CAST(coalesce(sum(n) FILTER (ago = 0), 0) AS BIGINT) AS tx_count_1h,
       CAST(coalesce(sum(total) FILTER (ago = 0), 0) AS DECIMAL(38,2)) AS amount_1h,
       CAST(sum(n) AS BIGINT) AS tx_count_24h, CAST(sum(total) AS DECIMAL(38,2)) AS amount_24h
FROM paid, range(24) AS r(ago) WHERE paid_hour + ago * INTERVAL 1 HOUR < TIMESTAMP '2026-03-31 00:00:00'
GROUP BY ALL"""

PAYMENT_VOLUME_USD_SQL = f"""
WITH usable AS (SELECT DISTINCT * FROM fx_rates WHERE rate_to_usd > 0 AND isfinite(rate_to_usd)),
valued AS (
    SELECT s.event_at, s.amount, CASE WHEN s.currency = 'USD' THEN 1.0 ELSE r.rate_to_usd END AS rate
    FROM ({STAGE_TRANSACTIONS_SQL}) s ASOF LEFT JOIN usable r ON s.currency = r.currency AND s.event_date >= r.rate_date
    WHERE s.event_at IS NOT NULL)
SELECT grain, date_trunc(grain, event_at) AS period_start, count(*) AS tx_count, count(rate) AS converted_count,
       coalesce(sum(amount * rate), 0.0)::DOUBLE AS total_usd
FROM valued, (VALUES ('hour'), ('day')) AS g(grain) GROUP BY ALL"""

_DOLLARS = """
usable AS (SELECT DISTINCT * FROM fx_rates WHERE rate_to_usd > 0 AND isfinite(rate_to_usd))"""

# Each transaction's first landing, with its outcome and whether the model flagged it.
FRAUD_LOSS_REPORT_SQL = f"""
WITH first_landed AS (
    SELECT * FROM landed_payments WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at, kafka_ts, user_id, event_time, amount, currency,
                               merchant_id) = 1),
{ENRICHED_CTE.replace("FROM landed_payments", "FROM first_landed")}, {EFFECTIVE_LABELS_CTE}, {_DOLLARS},
first_scored AS (
    SELECT transaction_id, fraud_probability > 0.7 AS flagged FROM predictions
    WHERE status_code = 200 AND fraud_probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY predicted_at, latency_ms, fraud_probability) = 1),
judged AS (
    SELECT e.merchant_category, e.amount * CASE WHEN e.currency = 'USD' THEN 1.0 ELSE r.rate_to_usd END AS usd,
           coalesce(f.is_fraud = 1, false) AS fraud, coalesce(f.is_fraud = 0, false) AS cleared, coalesce(p.flagged, false) AS flagged
    FROM enriched e LEFT JOIN effective f USING (transaction_id) LEFT JOIN first_scored p USING (transaction_id)
    ASOF LEFT JOIN usable r ON e.currency = r.currency AND e.event_date >= r.rate_date)
SELECT merchant_category, count(*) FILTER (fraud) AS fraud_count, coalesce(sum(usd) FILTER (fraud), 0)::DOUBLE AS fraud_usd,
       count(*) FILTER (fraud AND flagged) AS caught_count, coalesce(sum(usd) FILTER (fraud AND flagged), 0)::DOUBLE AS caught_usd,
       count(*) FILTER (fraud AND NOT flagged) AS missed_count, coalesce(sum(usd) FILTER (fraud AND NOT flagged), 0)::DOUBLE AS missed_usd,
       count(*) FILTER (cleared AND flagged) AS false_alarm_count,
       coalesce(sum(usd) FILTER (cleared AND flagged), 0)::DOUBLE AS false_alarm_usd
FROM judged GROUP BY merchant_category"""

USER_FEATURE_DRIFT_SQL = f"""
WITH backfill AS ({DAILY_FEATURE_BACKFILL_SQL}),
long AS (
    UNPIVOT (SELECT as_of_date, tx_count_30d::DOUBLE AS tx_count_30d, avg_amount_30d::DOUBLE AS avg_amount_30d,
                    round(coalesce(stddev_amount_30d, 0), 4) AS stddev_amount_30d, max_amount_30d::DOUBLE AS max_amount_30d,
                    unique_devices_30d::DOUBLE AS unique_devices_30d, unique_countries_30d::DOUBLE AS unique_countries_30d,
                    intl_tx_count_30d::DOUBLE AS intl_tx_count_30d, high_amount_count_30d::DOUBLE AS high_amount_count_30d
             FROM backfill)
    ON COLUMNS(* EXCLUDE as_of_date) INTO NAME feature VALUE value),
sides AS (
    SELECT as_of_date AS day, feature, value, 1 AS now, 0 AS before FROM long
    UNION ALL SELECT as_of_date + 1, feature, value, 0, 1 FROM long),
shares AS (
    SELECT *, sum(now) OVER upto / nullif(sum(now) OVER everyone, 0) - sum(before) OVER upto / nullif(sum(before) OVER everyone, 0) AS gap
    FROM sides WINDOW upto AS (PARTITION BY day, feature ORDER BY value), everyone AS (PARTITION BY day, feature)),
grid AS (
    SELECT CAST(d AS DATE) AS day, feature
    FROM range(DATE '2026-03-03', DATE '2026-04-01', INTERVAL 1 DAY) t(d),
         (SELECT unnest(['tx_count_30d', 'avg_amount_30d', 'stddev_amount_30d', 'max_amount_30d', 'unique_devices_30d',
                         'unique_countries_30d', 'intl_tx_count_30d', 'high_amount_count_30d']) AS feature))
SELECT day AS as_of_date, feature, CAST(coalesce(sum(now), 0) AS BIGINT) AS users, CAST(coalesce(sum(before), 0) AS BIGINT) AS previous_users,
       avg(value) FILTER (now = 1) AS mean, avg(value) FILTER (before = 1) AS previous_mean, max(abs(gap)) AS shift
FROM grid LEFT JOIN shares USING (day, feature) GROUP BY ALL"""
