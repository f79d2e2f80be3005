"""Every report with a plain-SQL statement gives the same rows as that SQL run by
DuckDB over the same tables, on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from ledgerline import runs
from ledgerline.plans import (
    billing,
    changes,
    closing,
    geography,
    lifecycle,
    moments,
    payments,
    profile,
    quality,
    refunds,
    retries,
    revenue,
    subscriptions,
    warehouse,
)
from tests.conftest import duck_over
from tests.helpers import assert_same_rows

CASES = [
    (runs.active_by_product, subscriptions.ACTIVE_BY_PRODUCT_SQL),
    (runs.cancelled_by_product, subscriptions.CANCELLED_BY_PRODUCT_SQL),
    (runs.never_subscribed_count, subscriptions.NEVER_SUBSCRIBED_COUNT_SQL),
    (runs.repeat_subscriber_count, subscriptions.REPEAT_SUBSCRIBER_COUNT_SQL),
    (runs.multi_product_subscriber_count, subscriptions.MULTI_PRODUCT_SUBSCRIBER_COUNT_SQL),
    (runs.clean_user_key, subscriptions.CLEAN_USER_KEY_SQL),
    (runs.billing_due_subscriptions, subscriptions.BILLING_DUE_SUBSCRIPTIONS_SQL),
    (runs.status_consistency_report, subscriptions.STATUS_CONSISTENCY_REPORT_SQL),
    (runs.subscription_date_anomalies, subscriptions.SUBSCRIPTION_DATE_ANOMALIES_SQL),
    (runs.unknown_user_codes, subscriptions.UNKNOWN_USER_CODES_SQL),
    (runs.active_by_region, geography.ACTIVE_BY_REGION_SQL),
    (runs.price_points_by_region, geography.PRICE_POINTS_BY_REGION_SQL),
    (runs.revenue_by_region, geography.REVENUE_BY_REGION_SQL),
    (runs.revenue_rollup_state_product, geography.REVENUE_ROLLUP_STATE_PRODUCT_SQL),
    (runs.normalize_user_profiles, geography.NORMALIZE_USER_PROFILES_SQL),
    (runs.place_name_variants, geography.PLACE_NAME_VARIANTS_SQL),
    (runs.link_accounts_by_phone, geography.LINK_ACCOUNTS_BY_PHONE_SQL),
    (runs.revenue_by_product_step, revenue.REVENUE_BY_PRODUCT_STEP_SQL),
    (runs.revenue_by_product, revenue.REVENUE_BY_PRODUCT_SQL),
    (runs.paid_revenue_by_product, revenue.PAID_REVENUE_BY_PRODUCT_SQL),
    (runs.lowest_revenue_product, revenue.LOWEST_REVENUE_PRODUCT_SQL),
    (runs.highest_revenue_product, revenue.HIGHEST_REVENUE_PRODUCT_SQL),
    (runs.revenue_by_month, revenue.REVENUE_BY_MONTH_SQL),
    (runs.net_revenue_by_month, revenue.NET_REVENUE_BY_MONTH_SQL),
    (runs.monthly_recurring_revenue, revenue.MONTHLY_RECURRING_REVENUE_SQL),
    (runs.top_subscribers_by_revenue, revenue.TOP_SUBSCRIBERS_BY_REVENUE_SQL),
    (runs.payment_method_counts, payments.PAYMENT_METHOD_COUNTS_SQL),
    (runs.payment_method_share, payments.PAYMENT_METHOD_SHARE_SQL),
    (runs.payment_method_share_monthly, payments.PAYMENT_METHOD_SHARE_MONTHLY_SQL),
    (runs.payment_failure_rate_by_method, payments.PAYMENT_FAILURE_RATE_BY_METHOD_SQL),
    (runs.failed_charge_recovery, payments.FAILED_CHARGE_RECOVERY_SQL),
    (runs.preferred_method_by_user, payments.PREFERRED_METHOD_BY_USER_SQL),
    (runs.new_subscriptions_by_month, lifecycle.NEW_SUBSCRIPTIONS_BY_MONTH_SQL),
    (runs.monthly_churn_rate, lifecycle.MONTHLY_CHURN_RATE_SQL),
    (runs.subscription_cohort_retention, lifecycle.SUBSCRIPTION_COHORT_RETENTION_SQL),
    (runs.subscription_tenure_by_product, lifecycle.SUBSCRIPTION_TENURE_BY_PRODUCT_SQL),
    (runs.cross_sell_pairs, lifecycle.CROSS_SELL_PAIRS_SQL),
    (runs.returning_subscribers, lifecycle.RETURNING_SUBSCRIBERS_SQL),
    (runs.subscriber_lifetime_value, lifecycle.SUBSCRIBER_LIFETIME_VALUE_SQL),
    (runs.subscription_charge_gaps, lifecycle.SUBSCRIPTION_CHARGE_GAPS_SQL),
    (runs.charges_outside_subscription_period, lifecycle.CHARGES_OUTSIDE_SUBSCRIPTION_PERIOD_SQL),
    (runs.late_arrival_report, lifecycle.LATE_ARRIVAL_REPORT_SQL),
    (runs.apply_subscription_updates, changes.APPLY_SUBSCRIPTION_UPDATES_SQL),
    (runs.subscription_history_scd2, changes.SUBSCRIPTION_HISTORY_SCD2_SQL),
    (runs.subscription_state_as_of, changes.SUBSCRIPTION_STATE_AS_OF_SQL),
    (runs.referential_integrity_report, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (runs.transactions_without_tariff, quality.TRANSACTIONS_WITHOUT_TARIFF_SQL),
    (runs.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (runs.charges_with_subscription_state, moments.CHARGES_WITH_SUBSCRIPTION_STATE_SQL),
    (runs.parallel_access_by_user, moments.PARALLEL_ACCESS_BY_USER_SQL),
    (runs.month_end_close, closing.LEDGER_REPORT_SQL),
    (runs.billing_run, billing.BILLING_RUN_SQL),
    (runs.refund_proposals, refunds.REFUND_PROPOSALS_SQL),
    (runs.retry_results_by_step, retries.RETRY_RESULTS_BY_STEP_SQL),
    (runs.column_profile_report, profile.COLUMN_PROFILE_SQL),
    (runs.build_warehouse, warehouse.CHARGE_FACTS_SQL),
    (runs.filter_active, subscriptions.FILTER_ACTIVE_SQL),
    (runs.filter_cancelled, subscriptions.FILTER_CANCELLED_SQL),
    (runs.filter_repeat_subscribers, subscriptions.FILTER_REPEAT_SUBSCRIBERS_SQL),
    (runs.agg_count_by, subscriptions.AGG_COUNT_BY_SQL),
    (runs.agg_count_non_null, subscriptions.AGG_COUNT_NON_NULL_SQL),
    (runs.agg_distinct, subscriptions.AGG_DISTINCT_SQL),
    (runs.anti_join_subscribers, subscriptions.ANTI_JOIN_SUBSCRIBERS_SQL),
    (runs.join_subscribers, geography.JOIN_SUBSCRIBERS_SQL),
    (runs.join_price_ladder, geography.JOIN_PRICE_LADDER_SQL),
    (runs.sort_report, geography.SORT_REPORT_SQL),
    (runs.join_transaction_prices, revenue.JOIN_TRANSACTION_PRICES_SQL),
    (runs.agg_sum_by, revenue.AGG_SUM_BY_SQL),
    (runs.window_share, revenue.WINDOW_SHARE_SQL),
    (runs.top_k, revenue.TOP_K_SQL),
    (runs.register_views, revenue.REVENUE_BY_PRODUCT_SQL),
    (runs.join_payment_methods, payments.JOIN_PAYMENT_METHODS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, sf001, duck, run, sql):
    assert_same_rows(run(spark, sf001), duck.execute(sql).fetchall())


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_over(odd_dir)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql_on_odd_tables(spark, odd_dir, duck_odd, run, sql):
    assert_same_rows(run(spark, odd_dir), duck_odd.execute(sql).fetchall())
