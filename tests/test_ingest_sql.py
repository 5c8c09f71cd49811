"""The ingest and data-test jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from riskloom.jobs import ingest, ingest_sql, quality

CASES = [
    ("quality_rule_failures", ingest.quality_rule_failures, ingest_sql.QUALITY_RULE_FAILURES_SQL),
    ("split_by_quality", ingest.split_by_quality, ingest_sql.SPLIT_BY_QUALITY_SQL),
    ("stamp_ingest_columns", ingest.stamp_ingest_columns, ingest_sql.STAMP_INGEST_COLUMNS_SQL),
    ("enforce_payment_contract", ingest.enforce_payment_contract, ingest_sql.ENFORCE_PAYMENT_CONTRACT_SQL),
    ("bronze_as_of", ingest.bronze_as_of, ingest_sql.BRONZE_AS_OF_SQL),
    ("scan_bronze_range", ingest.scan_bronze_range, ingest_sql.SCAN_BRONZE_RANGE_SQL),
    ("dedupe_landed_payments", ingest.dedupe_landed_payments, ingest_sql.DEDUPE_LANDED_PAYMENTS_SQL),
    ("table_row_counts", ingest.table_row_counts, ingest_sql.TABLE_ROW_COUNTS_SQL),
    ("check_not_null_fields", quality.check_not_null_fields, ingest_sql.CHECK_NOT_NULL_FIELDS_SQL),
    ("check_unique_transaction_ids", quality.check_unique_transaction_ids,
     ingest_sql.CHECK_UNIQUE_TRANSACTION_IDS_SQL),
    ("check_accepted_values", quality.check_accepted_values, ingest_sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_fraud_rate", quality.check_fraud_rate, ingest_sql.CHECK_FRAUD_RATE_SQL),
    ("check_future_events", quality.check_future_events, ingest_sql.CHECK_FUTURE_EVENTS_SQL),
    ("check_bronze_freshness", quality.check_bronze_freshness, ingest_sql.CHECK_BRONZE_FRESHNESS_SQL),
    ("quality_report", quality.quality_report, ingest_sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_root, odd_root, which, name, job, sql):
    root = small_root if which == "small" else odd_root
    assert_same_rows(job(spark, root), duck(root), sql)
