"""The nightly refresh: land, validate, merge, append, rebuild.

One function runs the whole night's work in order, each step reading what
the previous one wrote:

1. land the raw extract files as typed tables of a new dataset;
2. validate the raw records, writing the bad ones to a quarantine table
   and passing the good ones on in a validated table per source folder;
3. merge the subscription change feed into last night's subscription table,
   as a new version of it;
4. append charges that arrived after the stored high-water mark;
5. rebuild every report from the refreshed tables.

It returns one row per written table with its row count, so a scheduler can
log and alert on what the night produced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import changes, geography, jobs, lifecycle, payments, revenue, subscriptions
from ledgerline.sources.lake import land_extracts
from ledgerline.tables import LakeTables
from ledgerline.workspace import table_versions


def _rows(spark: SparkSession, step: str, table: str, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")
    )


#: Tables written at the same time: the cores that one leaves idle work on the others.
TABLES_AT_ONCE = 4


def write_tables(tables: dict[str, DataFrame], at_once: int = TABLES_AT_ONCE) -> None:
    """Writes each DataFrame to its path, replacing earlier output, ``at_once`` of them at a time.

    After a failure no further table is begun, and the failure is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        writes = [
            pool.submit(inheritable_thread_target(df.write.mode("overwrite").parquet), path) for path, df in tables.items()
        ]
        try:
            for write in as_completed(writes):
                write.result()
        finally:
            pool.shutdown(cancel_futures=True)


def batch_reports(
    subs: DataFrame, charges: DataFrame, users: DataFrame, tariffs: DataFrame, methods: DataFrame
) -> dict[str, DataFrame]:
    """Every batch report on subscriptions, places, revenue, payments and lifecycle, by name."""
    per_product = revenue.revenue_by_product(charges, tariffs)
    dated = charges.where(F.col("transacted_on").isNotNull())
    paid = charges.where(F.col("transaction_status") == 1)
    return {
        "active_by_product": subscriptions.active_by_product(subs),
        "cancelled_by_product": subscriptions.cancelled_by_product(subs),
        "never_subscribed_count": subscriptions.never_subscribed_count(users, subs),
        "repeat_subscriber_count": subscriptions.repeat_subscriber_count(subs),
        "multi_product_subscriber_count": subscriptions.multi_product_subscriber_count(subs),
        "billing_due_subscriptions": subscriptions.billing_due_subscriptions(subs),
        "status_consistency_report": subscriptions.status_consistency_report(subs),
        "subscription_date_anomalies": subscriptions.subscription_date_anomalies(subs),
        "unknown_user_codes": subscriptions.unknown_user_codes(subs, users),
        "active_by_region": geography.active_by_region(subs, users),
        "price_points_by_region": geography.price_points_by_region(subs, users, tariffs),
        "revenue_by_region": geography.revenue_by_region(charges, tariffs, subs, users),
        "revenue_rollup_state_product": geography.revenue_rollup_state_product(charges, tariffs, subs, users),
        "normalize_user_profiles": geography.normalize_user_profiles(users),
        "place_name_variants": geography.place_name_variants(users),
        "link_accounts_by_phone": geography.link_accounts_by_phone(users),
        "revenue_by_product_step": revenue.revenue_by_product_step(charges, tariffs),
        "revenue_by_product": per_product,
        "paid_revenue_by_product": revenue.paid_revenue_by_product(paid, tariffs),
        "lowest_revenue_product": revenue.lowest_revenue_product(per_product),
        "highest_revenue_product": revenue.highest_revenue_product(per_product),
        "revenue_by_month": revenue.revenue_by_month(charges, tariffs),
        "net_revenue_by_month": revenue.net_revenue_by_month(dated, tariffs),
        "monthly_recurring_revenue": revenue.monthly_recurring_revenue(subs, tariffs),
        "top_subscribers_by_revenue": revenue.top_subscribers_by_revenue(charges, tariffs, subs),
        "payment_method_counts": payments.payment_method_counts(charges, methods),
        "payment_method_share": payments.payment_method_share(charges, methods),
        "payment_method_share_monthly": payments.payment_method_share_monthly(charges, methods),
        "payment_failure_rate_by_method": payments.payment_failure_rate_by_method(charges, methods),
        "preferred_method_by_user": payments.preferred_method_by_user(charges, subs, methods),
        "failed_charge_recovery": payments.failed_charge_recovery(charges),
        "new_subscriptions_by_month": lifecycle.new_subscriptions_by_month(subs),
        "monthly_churn_rate": lifecycle.monthly_churn_rate(subs),
        "subscription_cohort_retention": lifecycle.subscription_cohort_retention(subs),
        "subscription_tenure_by_product": lifecycle.subscription_tenure_by_product(subs),
        "cross_sell_pairs": lifecycle.cross_sell_pairs(subs),
        "returning_subscribers": lifecycle.returning_subscribers(subs),
        "subscriber_lifetime_value": lifecycle.subscriber_lifetime_value(paid, tariffs, subs),
        "subscription_charge_gaps": lifecycle.subscription_charge_gaps(dated),
        "charges_outside_subscription_period": lifecycle.charges_outside_subscription_period(dated, subs),
        "late_arrival_report": lifecycle.late_arrival_report(charges),
    }


def _merge_subscriptions(spark: SparkSession, t: LakeTables, lake_root: str) -> tuple[str, str]:
    """Merges the change feed into the newest version of the subscription table,
    with subscriptions it does not hold yet taken from the snapshot, and writes
    the next version; returns its path and that of the rejected updates."""
    previous, merged = table_versions(spark, f"{lake_root}/subscriptions")
    current = changes.as_merge_target(t.subscriptions())
    if previous:
        held = spark.read.parquet(previous)
        current = held.unionByName(current.join(held.select("subscription_id"), "subscription_id", "left_anti"))
    base, rejects = f"{lake_root}/subscriptions_base", f"{lake_root}/update_rejects"
    current.write.mode("overwrite").parquet(base)
    jobs.merge_updates_into_lake(spark, base, t.updates(), merged, rejects)
    return merged, rejects


def nightly_refresh(
    spark: SparkSession, landing_root: str, extract_lines: DataFrame, tables_root: str, lake_root: str, dataset: str
) -> DataFrame:
    """Runs the nightly steps over ``tables_root`` (the current lake tables)
    and the raw files under ``landing_root``; writes everything under
    ``lake_root`` -> (step, table_name, rows)."""
    lake_root = lake_root.rstrip("/")
    t = LakeTables(spark, tables_root)
    written: list[tuple[str, str, str]] = []

    landed = land_extracts(spark, landing_root, lake_root, dataset)
    for row in landed.collect():
        written.append(("land", row.table_name, f"{lake_root}/{dataset}/data/{row.table_name}"))

    quarantine, validated = f"{lake_root}/quarantine", f"{lake_root}/validated_records"
    jobs.validate_extracts(spark, extract_lines, quarantine, validated)
    written += [("validate", "quarantine", quarantine), ("validate", "validated_records", validated)]

    merged, rejects = _merge_subscriptions(spark, t, lake_root)
    written += [("merge", "subscriptions", merged), ("merge", "update_rejects", rejects)]

    charges_path, state = f"{lake_root}/charges", f"{lake_root}/charges_state"
    source = t.billing_transactions()
    last_arrival = source.agg(F.max("recorded_at")).first()[0]
    if last_arrival is not None:
        jobs.run_increment(spark, source, charges_path, state, last_arrival)
        written.append(("append", "charges", charges_path))

    subs = spark.read.parquet(merged).drop("last_update_id", "last_changed_at")
    # The incremental load holds each transaction_id once, so it is read as is.
    charges = jobs.read_increments(spark, charges_path, state) if last_arrival else t.charges()
    reports = batch_reports(subs, charges, t.users(), t.tariffs(), t.payment_methods())
    paths = {name: f"{lake_root}/reports/{name}" for name in reports}
    write_tables({paths[name]: df for name, df in reports.items()})
    written += [("report", name, path) for name, path in paths.items()]

    out = [_rows(spark, step, table, path) for step, table, path in written]
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
