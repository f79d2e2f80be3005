"""One entry point per report: ``name(spark, root)``.

``root`` is a lake folder holding the billing tables as Parquet
(``<root>/<table>.parquet``). Each function reads the tables it needs,
removes redelivered copies where the report asks for it, and returns the
report as a lazy DataFrame. Jobs that write put their output in a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import wall_clock

from ledgerline.functions import date_text, decimal_comma
from ledgerline import operators as ops
from ledgerline.operators import unpriced_charges
from ledgerline.plans import (
    access,
    approximate,
    billing,
    changes,
    closing,
    geography,
    jobs,
    lifecycle,
    moments,
    payments,
    profile,
    quality,
    refunds,
    release,
    retries,
    revenue,
    subscriptions,
    warehouse,
)
from ledgerline.sources import lake
from ledgerline.tables import LakeTables
from ledgerline.workspace import fresh_folder


# --- subscriptions -------------------------------------------------------

def active_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Active subscriptions per product."""
    return subscriptions.active_by_product(LakeTables(spark, root).subscriptions())


def cancelled_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled subscriptions per product."""
    return subscriptions.cancelled_by_product(LakeTables(spark, root).subscriptions())


def never_subscribed_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users that no subscription of any status names."""
    t = LakeTables(spark, root)
    return subscriptions.never_subscribed_count(t.user_accounts(), t.subscriptions())


def repeat_subscriber_count(spark: SparkSession, root: str) -> DataFrame:
    """Users with two or more subscription rows, cancelled ones included."""
    return subscriptions.repeat_subscriber_count(LakeTables(spark, root).subscriptions())


def multi_product_subscriber_count(spark: SparkSession, root: str) -> DataFrame:
    """Users who subscribed to two or more different products."""
    return subscriptions.multi_product_subscriber_count(LakeTables(spark, root).subscriptions())


def clean_user_key(spark: SparkSession, root: str) -> DataFrame:
    """Each subscription's text user code beside its numeric key."""
    return subscriptions.clean_user_key(LakeTables(spark, root).subscriptions())


def billing_due_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Active subscriptions due for billing by ``as_of + horizon_days``."""
    return subscriptions.billing_due_subscriptions(LakeTables(spark, root).subscriptions())


def status_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Status text against presence of a cancellation date."""
    return subscriptions.status_consistency_report(LakeTables(spark, root).subscriptions())


def subscription_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions whose dates contradict each other or the snapshot day."""
    return subscriptions.subscription_date_anomalies(LakeTables(spark, root).subscriptions())


def unknown_user_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw user codes that name no user."""
    t = LakeTables(spark, root)
    return subscriptions.unknown_user_codes(t.subscriptions(), t.user_accounts())


# --- places --------------------------------------------------------------

def active_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Active subscriptions per place of the subscriber."""
    t = LakeTables(spark, root)
    return geography.active_by_region(t.subscriptions(), t.users())


def price_points_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ladder prices of every product anyone in a place ever subscribed to."""
    t = LakeTables(spark, root)
    return geography.price_points_by_region(t.subscriptions(), t.users(), t.tariffs())


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Amount billed per place."""
    t = LakeTables(spark, root)
    return geography.revenue_by_region(t.charges(), t.tariffs(), t.subscriptions(), t.users())


def revenue_rollup_state_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by state and product with state subtotals and a grand total."""
    t = LakeTables(spark, root)
    return geography.revenue_rollup_state_product(t.charges(), t.tariffs(), t.subscriptions(), t.users())


def approx_top_places_by_charges(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` places with the most charge rows, redelivered ones included."""
    t = LakeTables(spark, root)
    return geography.approx_top_places_by_charges(t.billing_transactions(), t.subscriptions(), t.users())


def normalize_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One clean profile per user."""
    return geography.normalize_user_profiles(LakeTables(spark, root).users())


def place_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City spellings grouped by their comparable key per state."""
    return geography.place_name_variants(LakeTables(spark, root).users())


def link_accounts_by_phone(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked by a shared phone number."""
    return geography.link_accounts_by_phone(LakeTables(spark, root).users())


# --- revenue ---------------------------------------------------------------

def revenue_by_product_step(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per rung of each product's ladder."""
    t = LakeTables(spark, root)
    return revenue.revenue_by_product_step(t.charges(), t.tariffs())


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product."""
    t = LakeTables(spark, root)
    return revenue.revenue_by_product(t.charges(), t.tariffs())


def paid_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product over charges whose status is in ``statuses`` (paid by default)."""
    t = LakeTables(spark, root)
    return revenue.paid_revenue_by_product(t.charges(F.col("transaction_status") == 1), t.tariffs())


def lowest_revenue_product(spark: SparkSession, root: str) -> DataFrame:
    """The row of a revenue-per-product report with the lowest revenue; ties go to the lowest product_id."""
    t = LakeTables(spark, root)
    return revenue.lowest_revenue_product(revenue.revenue_by_product(t.charges(), t.tariffs()))


def highest_revenue_product(spark: SparkSession, root: str) -> DataFrame:
    """The row with the highest revenue; ties go to the lowest product_id."""
    t = LakeTables(spark, root)
    return revenue.highest_revenue_product(revenue.revenue_by_product(t.charges(), t.tariffs()))


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and charge count per product and calendar month of the charge. Undated charges form a NULL month."""
    t = LakeTables(spark, root)
    return revenue.revenue_by_month(t.charges(), t.tariffs())


def net_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue (status 1) minus refunds and chargebacks (status 2 and 3) per month of the charge."""
    t = LakeTables(spark, root)
    return revenue.net_revenue_by_month(t.charges(F.col("transacted_on").isNotNull()), t.tariffs())


def monthly_recurring_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recurring revenue at each month's end."""
    t = LakeTables(spark, root)
    return revenue.monthly_recurring_revenue(t.subscriptions(), t.tariffs())


def top_subscribers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` users with the highest billed revenue (every status)."""
    t = LakeTables(spark, root)
    return revenue.top_subscribers_by_revenue(t.charges(), t.tariffs(), t.subscriptions())


# --- payments --------------------------------------------------------------

def payment_method_counts(spark: SparkSession, root: str) -> DataFrame:
    """Charges per product and method name, any status."""
    t = LakeTables(spark, root)
    return payments.payment_method_counts(t.charges(), t.payment_methods())


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    """Each method's fraction of its product's charges with a known method."""
    t = LakeTables(spark, root)
    return payments.payment_method_share(t.charges(), t.payment_methods())


def payment_method_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Method mix per product and calendar month of the charge."""
    t = LakeTables(spark, root)
    return payments.payment_method_share_monthly(t.charges(), t.payment_methods())


def payment_failure_rate_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Decline rate per method code, missing and unknown codes included."""
    t = LakeTables(spark, root)
    return payments.payment_failure_rate_by_method(t.charges(), t.payment_methods())


def preferred_method_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each paying user's most used method."""
    t = LakeTables(spark, root)
    return payments.preferred_method_by_user(t.charges(), t.subscriptions(), t.payment_methods())


def failed_charge_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Share of declined charges followed by a paid charge on the same subscription within ``window_days`` days (both ends included), per product."""
    dated = F.col("transacted_on").isNotNull() & F.col("transaction_status").isin(0, 1)
    t = LakeTables(spark, root)
    return payments.failed_charge_recovery(t.charges(dated), lots=t.charge_lots())


# --- lifecycle ---------------------------------------------------------------

def new_subscriptions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Starts and cancellations per product and calendar month."""
    return lifecycle.new_subscriptions_by_month(LakeTables(spark, root).subscriptions())


def monthly_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month, subscriptions active at its first day and the share of them cancelled within it."""
    return lifecycle.monthly_churn_rate(LakeTables(spark, root).subscriptions())


def subscription_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each monthly start cohort still uncancelled k months later."""
    return lifecycle.subscription_cohort_retention(LakeTables(spark, root).subscriptions())


def subscription_tenure_by_product(spark: SparkSession, root: str) -> DataFrame:
    """How long cancelled subscriptions lasted, per product."""
    return lifecycle.subscription_tenure_by_product(LakeTables(spark, root).subscriptions())


def cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Users holding both products of a pair, at any time."""
    return lifecycle.cross_sell_pairs(LakeTables(spark, root).subscriptions())


def returning_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Users who started a new subscription after their first cancellation."""
    return lifecycle.returning_subscribers(LakeTables(spark, root).subscriptions())


def subscriber_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per user, paid revenue over all their subscriptions."""
    t = LakeTables(spark, root)
    return lifecycle.subscriber_lifetime_value(t.charges(F.col("transaction_status") == 1), t.tariffs(), t.subscriptions())


def subscription_charge_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription, the span of its dated charges and the longest gap between consecutive distinct charge dates."""
    return lifecycle.subscription_charge_gaps(LakeTables(spark, root).charges(F.col("transacted_on").isNotNull()))


def charges_outside_subscription_period(spark: SparkSession, root: str) -> DataFrame:
    """Charges dated before their subscription started or after it was cancelled, per product of the charge."""
    t = LakeTables(spark, root)
    return lifecycle.charges_outside_subscription_period(t.charges(F.col("transacted_on").isNotNull()), t.subscriptions())


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, charges that arrived and those more than a day after their business date."""
    return lifecycle.late_arrival_report(LakeTables(spark, root).charges())


def subscription_access_periods(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken periods of access that paid charges bought, per subscription and product."""
    t = LakeTables(spark, root)
    return access.subscription_access_periods(t.charges(F.col("transaction_status") == 1), t.tariffs(), t.charge_lots())


def revenue_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Revenue billed, earned as access days pass, and still deferred, per product and month."""
    t = LakeTables(spark, root)
    return access.revenue_recognition(t.charges(F.col("transaction_status") == 1), t.tariffs())


def revenue_movement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in paid revenue by new, returning, growing, shrinking and lost users."""
    t = LakeTables(spark, root)
    return access.revenue_movement_by_month(t.charges(F.col("transaction_status") == 1), t.tariffs(), t.subscriptions())


def payment_outage_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a payment method declined clearly more charges than in the four weeks before."""
    return access.payment_outage_days(LakeTables(spark, root).charges(F.col("transacted_on").isNotNull()))


# --- change feed -------------------------------------------------------------

def apply_subscription_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merges the change feed into a lake copy of the subscription table (the
    merge target), writing unknown-subscription updates to a rejects table."""
    t = LakeTables(spark, root)
    base = fresh_folder(spark, "subscriptions-merge")
    changes.as_merge_target(t.subscriptions()).write.parquet(f"{base}/v0")
    merged = jobs.merge_updates_into_lake(spark, f"{base}/v0", t.updates(), f"{base}/v1", f"{base}/rejects")
    return merged.drop("last_changed_at")


def subscription_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of every subscription, maintained the way it runs in
    production: the history of earlier arrivals is written first, then the
    last 30 days of arrivals extend it (closing the versions they supersede)
    into the final table, which is returned as written."""
    updates = LakeTables(spark, root).updates()
    base = fresh_folder(spark, "subscription-history")
    last = updates.agg(F.max("received_at")).first()[0]
    if last is None:
        changes.subscription_history_scd2(updates).write.parquet(f"{base}/v1")
        return spark.read.parquet(f"{base}/v1")
    cut = wall_clock(last - dt.timedelta(days=30))
    changes.subscription_history_scd2(updates.where(F.col("received_at") < cut)).write.parquet(f"{base}/v1")
    extended = changes.extend_history(spark.read.parquet(f"{base}/v1"), updates.where(F.col("received_at") >= cut))
    extended.write.parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2")


def subscription_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each subscription's state by its latest update at or before ``as_of`` (by event time, whenever it arrived)."""
    return changes.subscription_state_as_of(LakeTables(spark, root).updates())


# --- quality -----------------------------------------------------------------

def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked and rows pointing at nothing, per implied foreign key."""
    t = LakeTables(spark, root)
    return quality.referential_integrity_report(
        t.charges(), t.subscriptions(), t.updates(), t.users(), t.products(), t.tariffs(), t.payment_methods()
    )


def transactions_without_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Writes unpriced charges to a quarantine table and counts them from it."""
    t = LakeTables(spark, root)
    path = fresh_folder(spark, "unpriced-charges")
    unpriced_charges(t.charges(), t.tariffs()).write.parquet(path)
    return quality.transactions_without_tariff(spark.read.parquet(path), t.tariffs())


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """``duplicate_rows`` for several tables, one row per table name."""
    t = LakeTables(spark, root)
    return quality.duplicate_rows_report(
        {
            "user_accounts": t.user_accounts(),
            "billing_transactions": t.billing_transactions(),
            "subscription_updates": t.subscription_updates(),
        }
    )


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes good extract records to a validated table per source folder and bad ones to a quarantine table, which is returned."""
    base = fresh_folder(spark, "validation")
    return jobs.validate_extracts(spark, LakeTables(spark, root).extract_lines(), f"{base}/quarantine", f"{base}/validated")


def extract_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each raw extract file."""
    return quality.extract_file_summary(LakeTables(spark, root).extract_lines())


# --- approximate -----------------------------------------------------------

def approx_distinct_payers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscriptions with a paid charge per month."""
    return approximate.approx_distinct_payers_by_month(LakeTables(spark, root).billing_transactions())


def approx_charges_per_subscription_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the approximate median, 90th and 99th percentile of charges per subscription."""
    return approximate.approx_charges_per_subscription_quantiles(LakeTables(spark, root).charges())


def sample_transactions_by_product(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the distinct charges of every product (NULL product included)."""
    return approximate.sample_transactions_by_product(LakeTables(spark, root).charges())


def column_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and blank values, distinct values and range of every column of the source tables."""
    t = LakeTables(spark, root)
    return profile.column_profile_report({name: t.read(name) for name in profile.PROFILED})


# --- cleaning ----------------------------------------------------------------

def clean_decimal_comma(spark: SparkSession, root: str) -> DataFrame:
    """Tariff price text beside its exact decimal value."""
    tariffs = LakeTables(spark, root).tariffs()
    return tariffs.select("product_id", "step", F.col("price").alias("price_text"), decimal_comma("price").alias("price"))


def clean_date(spark: SparkSession, root: str) -> DataFrame:
    """Product launch text beside its date."""
    products = LakeTables(spark, root).products()
    return products.select("product_id", F.col("created_on").alias("created_text"), date_text("created_on").alias("created_on"))


# --- lake jobs -----------------------------------------------------------------

def export_revenue_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes revenue per product to ``path`` as ';' text with the header product_id;revenue and dot decimals, replacing earlier output; returns the written text read back."""
    t = LakeTables(spark, root)
    return jobs.export_revenue_csv(spark, t.charges(), t.tariffs(), fresh_folder(spark, "revenue-export"))


def clean_tariff_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """The tariff price fix: writes the ladder with exact dot-decimal prices as ';' text with a header (replacing earlier output), then reads it back with the fixed tariff schema."""
    return jobs.clean_tariff_prices_job(spark, LakeTables(spark, root).tariffs(), fresh_folder(spark, "tariffs-clean"))


def write_transactions_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Writes de-duplicated charges partitioned by business month and returns the rows per written month partition."""
    t = LakeTables(spark, root)
    return jobs.write_transactions_partitioned(spark, t.charges(), fresh_folder(spark, "charges-by-month"))


def incremental_transaction_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads charges into the lake in monthly runs by arrival time, each exactly once."""
    base = fresh_folder(spark, "incremental-load")
    source = LakeTables(spark, root).billing_transactions()
    return jobs.incremental_transaction_load(spark, source, f"{base}/lake", f"{base}/state")


# --- states and access at one time ---------------------------------------------

def charges_with_subscription_state(spark: SparkSession, root: str) -> DataFrame:
    """Each charge beside the state its subscription was in when the day of the charge began."""
    t = LakeTables(spark, root)
    return moments.charges_with_subscription_state(t.charges(), t.updates())


def parallel_access_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Users with access to two products on the same days, and for how long."""
    t = LakeTables(spark, root)
    return moments.parallel_access_by_user(t.charges(), t.tariffs(), t.subscriptions())


# --- books, billing and releases -------------------------------------------------

def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """Posts paid revenue month by month to a ledger whose closed months never change."""
    t, ledger = LakeTables(spark, root), fresh_folder(spark, "ledger")
    closing.close_months(spark, t.billing_transactions(), t.tariffs(), ledger)
    return closing.ledger_report(closing.read_ledger(spark, ledger))


def billing_run(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Charge requests for the subscriptions due on a run date, one ladder step down after a decline."""
    t = LakeTables(spark, root)
    tables = t.subscriptions(), t.billing_transactions(), t.tariffs()
    return billing.billing_run(spark, *tables, fresh_folder(spark, "billing-run"), as_of)


def refund_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Proposes refunds for paid charges that bought only days already paid for."""
    t = LakeTables(spark, root)
    return refunds.propose_refunds(spark, t.charges(), t.tariffs(), fresh_folder(spark, "refund-proposals"))


def retry_results_by_step(spark: SparkSession, root: str) -> DataFrame:
    """Which ladder step was tried after a declined charge, and how often it was paid."""
    t = LakeTables(spark, root)
    return retries.retry_results_by_step(t.charges(), t.tariffs())


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Builds the star schema of charges and returns its fact table."""
    return warehouse.build_warehouse(spark, LakeTables(spark, root), fresh_folder(spark, "warehouse"))


def release_anonymous_users(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Releases users and subscriptions without identities. Without a secret a new one is drawn, so
    that tokens can't be matched with those of other releases."""
    t = LakeTables(spark, root)
    return release.release_anonymous_users(
        spark, t.users(), t.subscriptions(), fresh_folder(spark, "release"), secret or secrets.token_bytes(32)
    )


# --- building blocks ----------------------------------------------------------
# Each shared step run on its own over the whole tables: filters and joins
# return the row ids plus the columns they add, aggregates their counts.

def filter_active(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions without a cancellation date."""
    subs = LakeTables(spark, root).subscriptions()
    return subscriptions.filter_active(subs).select("subscription_id", "product_id", "cancelled_on")


def filter_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions with a cancellation date."""
    subs = LakeTables(spark, root).subscriptions()
    return subscriptions.filter_cancelled(subs).select("subscription_id", "product_id", "cancelled_on")


def filter_repeat_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """User keys holding more than one subscription, with their count."""
    return subscriptions.filter_repeat_subscribers(LakeTables(spark, root).subscriptions())


def join_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Each subscription with its user's city and state (matched by numeric key)."""

    t = LakeTables(spark, root)
    subs = t.subscriptions().select("subscription_id", "user_code")
    return ops.join_subscribers(subs, t.users(), spread_by="subscription_id").select(
        "subscription_id", "user_id", "city", "state"
    )


def join_price_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Each subscription's place beside every step price of its product."""

    t = LakeTables(spark, root)
    subs = t.subscriptions().select("subscription_id", "user_code", "product_id")
    placed = ops.join_subscribers(subs, t.users(), spread_by="subscription_id")
    return ops.join_price_ladder(placed, t.tariffs()).select("subscription_id", "product_id", "step", "price", "city", "state")


def join_transaction_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct charge with the price of its ladder step."""

    t = LakeTables(spark, root)
    return ops.price_charges(t.charges().select("transaction_id", "product_id", "step"), t.tariffs())


def join_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct charge with a known method, beside the method's name."""

    t = LakeTables(spark, root)
    return ops.join_payment_methods(t.charges().select("transaction_id", "method_id"), t.payment_methods())


def anti_join_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """User ids that no subscription names."""

    t = LakeTables(spark, root)
    return ops.users_without_subscription(t.users().select("user_id"), t.subscriptions()).select("user_id")


def agg_count_by(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions per product and status text."""

    return ops.count_by(LakeTables(spark, root).subscriptions(), ["product_id", "subscription_status"], "subscriptions")


def agg_count_non_null(spark: SparkSession, root: str) -> DataFrame:
    """How many subscriptions carry a cancellation date."""

    return ops.count_non_null(LakeTables(spark, root).subscriptions(), "cancelled_on", "cancelled")


def agg_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user_code, product_id) pairs of the subscriptions."""

    return ops.distinct_of(LakeTables(spark, root).subscriptions(), ["user_code", "product_id"])


def agg_sum_by(spark: SparkSession, root: str) -> DataFrame:
    """Priced charge value summed per product and status."""

    t = LakeTables(spark, root)
    priced = ops.price_charges(t.charges().select("product_id", "step", "transaction_status"), t.tariffs())
    return ops.sum_by(priced, ["product_id", "transaction_status"], "price", "revenue")


def window_share(spark: SparkSession, root: str) -> DataFrame:
    """Each ladder step's share of its product's priced charges."""

    t = LakeTables(spark, root)
    per_step = ops.count_by(ops.price_charges(t.charges().select("product_id", "step"), t.tariffs()), ["product_id", "step"], "charges")
    return ops.window_share(per_step, ["product_id"], "charges")


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """Active subscriptions per place, sorted by state and city."""

    t = LakeTables(spark, root)
    return ops.sort_report(geography.active_by_region(t.subscriptions(), t.users()), ["state", "city"])


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The three ladder steps with the highest revenue."""

    t = LakeTables(spark, root)
    return ops.top_k(revenue.revenue_by_product_step(t.charges(), t.tariffs()), "revenue", ["product_id", "step"], k=3)


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per ladder step written as ';' text and read back as text."""

    t = LakeTables(spark, root)
    path = fresh_folder(spark, "step-revenue-csv")
    lake.sink_csv(revenue.revenue_by_product_step(t.charges(), t.tariffs()), path)
    return lake.read_csv_text(spark, path, ["product_id", "step", "revenue"])


REVENUE_BY_PRODUCT_VIEWS_SQL = """
SELECT c.product_id, sum(l.price) AS revenue
FROM charges c JOIN price_ladder l ON c.product_id = l.product_id AND c.step = l.step
GROUP BY c.product_id
"""


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product through named session views and Spark SQL."""

    t = LakeTables(spark, root)
    ladder = ops.clean_tariffs(t.tariffs())
    lake.register_views({"charges": t.charges(), "price_ladder": ladder})
    return spark.sql(REVENUE_BY_PRODUCT_VIEWS_SQL)


# --- models ---------------------------------------------------------------------

def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next three months of revenue per product from a linear trend, with the
    trend's holdout error."""
    from ledgerline.plans import forecasting

    t = LakeTables(spark, root)
    return forecasting.revenue_forecast(t.charges(), t.tariffs())


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of cancelling for every active subscription, from a logistic
    model trained on past subscriptions, with its holdout AUC."""
    from ledgerline.plans import models

    t = LakeTables(spark, root)
    return models.churn_propensity_model(t.subscriptions(), t.charges(), t.users())


def payment_decline_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of decline for every charge attempt, from a logistic model on
    method, product, step and the subscription's history, with its holdout AUC."""
    from ledgerline.plans import models

    t = LakeTables(spark, root)
    return models.payment_decline_model(t.charges(), t.subscriptions())


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """Users clustered into four segments by age, tenure, products held and
    paid revenue."""
    from ledgerline.plans import models

    t = LakeTables(spark, root)
    return models.user_segments(t.users(), t.subscriptions(), t.charges(), t.tariffs())
