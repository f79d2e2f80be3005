"""Shapes of the physical plans: no Python in the hot path, lookups
broadcast, filters and columns pushed into the Parquet scans, and sorted
reports really sorted."""

from __future__ import annotations

import pytest

from ledgerline import runs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


ALL_RUNS = [
    runs.revenue_by_product, runs.revenue_by_region, runs.payment_method_share, runs.active_by_region,
    runs.price_points_by_region, runs.never_subscribed_count, runs.failed_charge_recovery, runs.monthly_churn_rate,
    runs.subscription_cohort_retention, runs.cross_sell_pairs, runs.normalize_user_profiles, runs.extract_file_summary,
]


@pytest.mark.parametrize("run", ALL_RUNS, ids=[r.__name__ for r in ALL_RUNS])
def test_no_python_udf(spark, sf001, run):
    text = plan_text(run(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_tariffs_are_broadcast_and_charges_pruned(spark, sf001):
    df = runs.net_revenue_by_month(spark, sf001)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(transacted_on)" in text
    scan = [line for line in text.splitlines() if "billing_transactions" in line][0]
    assert "recorded_at" not in scan and "method_id" not in scan


def test_no_join_is_forced_into_a_broadcast(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for run in (runs.revenue_by_region, runs.price_points_by_region, runs.preferred_method_by_user):
            assert "BroadcastExchange" not in plan_text(run(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_charge_recovery_reads_charges_once_and_joins_nothing(spark, sf001):
    text = plan_text(runs.failed_charge_recovery(spark, sf001))
    assert "Join" not in text
    assert text.count("billing_transactions.parquet") == 1


def test_sorted_reports_are_sorted(spark, sf001):
    steps = [(r.product_id, r.step) for r in runs.revenue_by_product_step(spark, sf001).collect()]
    assert steps == sorted(steps)
    counts = [(r.product_id if r.product_id is not None else -1, r.method_name) for r in runs.payment_method_counts(spark, sf001).collect()]
    assert counts == sorted(counts)


def test_anti_join_shuffles_when_broadcast_is_off(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = runs.never_subscribed_count(spark, sf001)
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "LeftAnti" in text
        assert "BroadcastNestedLoopJoin" not in text and "NullAware" not in text
        assert df.first()[0] > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
