"""Physical plans: broadcast enrichment, pushed scan filters, pruned columns and no Python UDFs."""

from __future__ import annotations

from riskloom.jobs import ingest, marts, monitoring, quality


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_enrichment_broadcasts_the_dimension(spark, small_root, capsys):
    plan = _plan(marts.enrich_transactions(spark, small_root), capsys)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_range_scan_pushes_filters_and_prunes_columns(spark, small_root, capsys):
    plan = _plan(ingest.scan_bronze_range(spark, small_root), capsys)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time," in plan
    assert "ReadSchema: struct<transaction_id:string,user_id:string,amount:double,event_time:bigint>" in plan


def test_no_python_udf_in_any_batch_job(spark, small_root, capsys):
    jobs = [marts.user_risk_profiles, marts.hourly_metrics_frame, marts.rolling_user_amounts,
            marts.daily_feature_backfill, ingest.decode_payment_messages, ingest.dedupe_landed_payments,
            monitoring.latency_quantiles, monitoring.topic_offset_totals, monitoring.evaluation_report]
    for job in jobs:
        plan = _plan(job(spark, small_root), capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_largest_table_is_read_few_times(spark, small_root, capsys):
    # Hourly metrics: all payments, and the fraudulent ones. The report adds row-level tests and uniqueness.
    for job, most in [(marts.user_risk_profiles, 1), (marts.hourly_metrics_frame, 2), (quality.quality_report, 4)]:
        capsys.readouterr()
        job(spark, small_root).explain(mode="simple")
        plan = capsys.readouterr().out
        assert 0 < sum("FileScan" in line and "landed_payments" in line for line in plan.splitlines()) <= most, job.__name__
