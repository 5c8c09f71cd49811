"""Reference SQL (DuckDB dialect) stating what the ingest and data-test jobs return."""

from riskloom.jobs.marts_sql import AS_OF_SQL, ENRICHED_CTE, EFFECTIVE_LABELS_CTE, STAGED_CTE

# Landed rows with their timestamps as naive UTC values.
LANDED_UTC = ("SELECT * REPLACE (kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, "
              "loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM landed_payments")

_FAILED_RULES = """list_filter([
        CASE WHEN NOT coalesce(amount > 0 AND isfinite(amount), false) THEN 'amount_positive' END,
        CASE WHEN user_id IS NULL THEN 'user_id_not_null' END,
        CASE WHEN transaction_id IS NULL THEN 'tx_id_not_null' END,
        CASE WHEN NOT coalesce(event_time > 0, false) THEN 'valid_event_time' END
    ], lambda x: x IS NOT NULL)"""

QUALITY_RULE_FAILURES_SQL = f"SELECT *, {_FAILED_RULES} AS failed_rules FROM ({LANDED_UTC})"

SPLIT_BY_QUALITY_SQL = f"SELECT *, len({_FAILED_RULES}) = 0 AS is_valid FROM ({LANDED_UTC})"

STAMP_INGEST_COLUMNS_SQL = f"""
SELECT transaction_id, event_time,
       CAST(make_timestamp(CAST(floor(event_time / 86400000.0) AS BIGINT) * 86400000000) AS DATE) AS event_date,
       {AS_OF_SQL} AS loaded_at
FROM landed_payments"""

ENFORCE_PAYMENT_CONTRACT_SQL = f"""
SELECT * REPLACE (coalesce(metadata, MAP {{}})::MAP(VARCHAR, VARCHAR) AS metadata),
       list_filter([
           CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
           CASE WHEN user_id IS NULL THEN 'user_id' END,
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN currency IS NULL THEN 'currency' END,
           CASE WHEN merchant_id IS NULL THEN 'merchant_id' END,
           CASE WHEN merchant_name IS NULL THEN 'merchant_name' END,
           CASE WHEN country IS NULL THEN 'country' END,
           CASE WHEN city IS NULL THEN 'city' END,
           CASE WHEN device_id IS NULL THEN 'device_id' END,
           CASE WHEN device_type IS NULL OR device_type NOT IN ('mobile', 'web', 'atm', 'pos')
                THEN 'device_type' END,
           CASE WHEN event_time IS NULL THEN 'event_time' END,
           CASE WHEN is_international IS NULL THEN 'is_international' END
       ], lambda x: x IS NOT NULL) AS violations,
       len(violations) = 0 AS contract_ok
FROM ({LANDED_UTC})"""

BRONZE_AS_OF_SQL = f"SELECT * FROM ({LANDED_UTC}) WHERE loaded_at <= TIMESTAMP '2026-03-15 00:00:00'"

SCAN_BRONZE_RANGE_SQL = """
SELECT transaction_id, user_id, amount, event_time,
       CAST(make_timestamp(CAST(floor(event_time / 86400000.0) AS BIGINT) * 86400000000) AS DATE) AS event_date
FROM landed_payments
WHERE event_time >= epoch_ms(TIMESTAMP '2026-03-10 00:00:00')
  AND event_time < epoch_ms(TIMESTAMP '2026-03-13 00:00:00')"""

DEDUPE_LANDED_PAYMENTS_SQL = f"""
SELECT * FROM ({LANDED_UTC})
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at NULLS LAST, kafka_ts NULLS LAST, user_id NULLS LAST, event_time NULLS LAST,
             amount NULLS LAST, currency NULLS LAST, merchant_id NULLS LAST,
             merchant_name NULLS LAST, country NULLS LAST, city NULLS LAST, device_id NULLS LAST,
             device_type NULLS LAST, is_international NULLS LAST,
             metadata IS NULL) = 1"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["landed_payments", "payment_messages", "dead_letters", "merchants", "fraud_labels",
              "predictions", "feature_cache", "topic_offsets", "consumer_commits"])

_NOT_NULL_ROWS = f"""
not_null AS (
    SELECT t.table_name, t.column_name, l.transaction_id, l.user_id,
           l.loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM landed_payments l,
         (VALUES ('landed_payments', 'transaction_id'), ('landed_payments', 'user_id'),
                 ('landed_payments', 'amount'), ('landed_payments', 'event_time'),
                 ('stage_transactions', 'transaction_id'), ('stage_transactions', 'user_id'),
                 ('stage_transactions', 'amount'), ('stage_transactions', 'event_at')) t(table_name, column_name)
    WHERE (t.table_name = 'landed_payments' AND (
              (t.column_name = 'transaction_id' AND l.transaction_id IS NULL)
           OR (t.column_name = 'user_id' AND l.user_id IS NULL)
           OR (t.column_name = 'amount' AND l.amount IS NULL)
           OR (t.column_name = 'event_time' AND l.event_time IS NULL)))
       OR (t.table_name = 'stage_transactions'
           AND l.transaction_id IS NOT NULL AND l.amount > 0 AND isfinite(l.amount) AND (
              (t.column_name = 'user_id' AND l.user_id IS NULL)
           OR (t.column_name = 'event_at' AND l.event_time IS NULL)))
)"""

CHECK_NOT_NULL_FIELDS_SQL = f"WITH {_NOT_NULL_ROWS} SELECT * FROM not_null"

_DUPLICATES = """
duplicates AS (
    SELECT transaction_id, count(*) AS occurrences FROM staged
    WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
)"""

CHECK_UNIQUE_TRANSACTION_IDS_SQL = f"WITH {STAGED_CTE}, {_DUPLICATES} SELECT * FROM duplicates"

_UNACCEPTED = """
unaccepted AS (
    SELECT 'currency' AS column_name, currency AS value, count(*) AS occurrences FROM staged
    WHERE currency NOT IN ('USD', 'NGN', 'GBP', 'EUR') GROUP BY currency
    UNION ALL
    SELECT 'device_type', device_type, count(*) FROM staged
    WHERE device_type NOT IN ('mobile', 'web', 'atm', 'pos') GROUP BY device_type
)"""

CHECK_ACCEPTED_VALUES_SQL = f"WITH {STAGED_CTE}, {_UNACCEPTED} SELECT * FROM unaccepted"

_HIGH_FRAUD = """
high_fraud AS (
    SELECT date_trunc('hour', e.event_at) AS hour_bucket,
           CAST(count(*) FILTER (WHERE f.is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate
    FROM enriched e LEFT JOIN effective f ON e.transaction_id = f.transaction_id
    WHERE e.event_at IS NOT NULL GROUP BY 1 HAVING fraud_rate > 0.5
)"""

CHECK_FRAUD_RATE_SQL = f"WITH {ENRICHED_CTE}, {EFFECTIVE_LABELS_CTE}, {_HIGH_FRAUD} SELECT * FROM high_fraud"

CHECK_FUTURE_EVENTS_SQL = f"""WITH {STAGED_CTE}
SELECT transaction_id, event_at, {AS_OF_SQL} AS checked_at FROM staged
WHERE event_at > {AS_OF_SQL} + INTERVAL 1 HOUR"""

CHECK_BRONZE_FRESHNESS_SQL = """
WITH latest AS (
    SELECT max(loaded_at) AT TIME ZONE 'UTC' AS latest_loaded_at FROM landed_payments
    WHERE loaded_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
)
SELECT latest_loaded_at,
       (epoch_us(TIMESTAMP '2026-03-31 00:00:00') - epoch_us(latest_loaded_at)) / 1e6 AS age_seconds,
       CASE WHEN latest_loaded_at IS NULL THEN 'empty'
            WHEN (epoch_us(TIMESTAMP '2026-03-31 00:00:00') - epoch_us(latest_loaded_at)) / 1e6 > 300
            THEN 'stale' ELSE 'fresh' END AS status
FROM latest"""

QUALITY_REPORT_SQL = f"""WITH {ENRICHED_CTE}, {EFFECTIVE_LABELS_CTE}, {_NOT_NULL_ROWS},
{_DUPLICATES}, {_UNACCEPTED}, {_HIGH_FRAUD},
counts AS (
    SELECT 'not_null_landed_transaction_id' AS assertion,
           (SELECT count(*) FROM not_null WHERE table_name = 'landed_payments'
              AND column_name = 'transaction_id') AS failures
    UNION ALL SELECT 'not_null_landed_user_id', (SELECT count(*) FROM not_null
        WHERE table_name = 'landed_payments' AND column_name = 'user_id')
    UNION ALL SELECT 'not_null_landed_amount', (SELECT count(*) FROM not_null
        WHERE table_name = 'landed_payments' AND column_name = 'amount')
    UNION ALL SELECT 'not_null_landed_event_time', (SELECT count(*) FROM not_null
        WHERE table_name = 'landed_payments' AND column_name = 'event_time')
    UNION ALL SELECT 'not_null_staged_transaction_id', (SELECT count(*) FROM not_null
        WHERE table_name = 'stage_transactions' AND column_name = 'transaction_id')
    UNION ALL SELECT 'unique_staged_transaction_id', (SELECT count(*) FROM duplicates)
    UNION ALL SELECT 'not_null_staged_user_id', (SELECT count(*) FROM not_null
        WHERE table_name = 'stage_transactions' AND column_name = 'user_id')
    UNION ALL SELECT 'not_null_staged_amount', (SELECT count(*) FROM not_null
        WHERE table_name = 'stage_transactions' AND column_name = 'amount')
    UNION ALL SELECT 'accepted_staged_currency', (SELECT count(*) FROM unaccepted
        WHERE column_name = 'currency')
    UNION ALL SELECT 'accepted_staged_device_type', (SELECT count(*) FROM unaccepted
        WHERE column_name = 'device_type')
    UNION ALL SELECT 'not_null_staged_event_at', (SELECT count(*) FROM not_null
        WHERE table_name = 'stage_transactions' AND column_name = 'event_at')
    UNION ALL SELECT 'fraud_rate_reasonable', (SELECT count(*) FROM high_fraud)
    UNION ALL SELECT 'no_future_events', (SELECT count(*) FROM staged
        WHERE event_at > {AS_OF_SQL} + INTERVAL 1 HOUR)
)
SELECT assertion, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS verdict
FROM counts"""
