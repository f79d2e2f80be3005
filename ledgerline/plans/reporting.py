"""Report jobs that start from the raw extract files of a landing folder.

Each job scans the folders it needs with their fixed layouts, removes records
that were delivered twice (identical records count once), computes its
reports with the same plans as the lake reports, writes every result under
``output_root`` and registers the tables and results as session views so
they can be queried with SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import money, sort_lookup_sized, window_share
from ledgerline.plans import geography, payments, revenue, subscriptions
from ledgerline.sources.extracts import scan_payment_methods, scan_subscriptions, scan_tariffs, scan_transactions, scan_users
from ledgerline.sources.lake import register_views


def _ladder_as_text(tariffs: DataFrame) -> DataFrame:
    """Scanned tariffs carry exact prices already; the report plans read the
    price text, so hand them the canonical dot-decimal text."""
    return tariffs.withColumn("price", F.col("price").cast("string"))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def revenue_report_job(spark: SparkSession, landing_root: str, output_root: str) -> DataFrame:
    """Prices every charge record by its ladder step and writes revenue per
    (product, step), per product, and the lowest and highest product (ties to
    the lowest product_id). Returns revenue per product as written."""
    landing_root, output_root = landing_root.rstrip("/"), output_root.rstrip("/")
    tariffs = _ladder_as_text(scan_tariffs(spark, f"{landing_root}/tariffs"))
    charges = scan_transactions(spark, f"{landing_root}/transactions").distinct()
    per_step = _write(revenue.revenue_by_product_step(charges, tariffs), f"{output_root}/revenue_by_product_step")
    per_product = _write(
        sort_lookup_sized(per_step.groupBy("product_id").agg(money(F.sum("revenue")).alias("revenue")), ["product_id"]),
        f"{output_root}/revenue_by_product",
    )
    lowest = _write(revenue.lowest_revenue_product(per_product), f"{output_root}/lowest_revenue_product")
    highest = _write(revenue.highest_revenue_product(per_product), f"{output_root}/highest_revenue_product")
    register_views(
        {
            "tariffs": tariffs,
            "transactions": charges,
            "revenue_by_product_step": per_step,
            "revenue_by_product": per_product,
            "lowest_revenue_product": lowest,
            "highest_revenue_product": highest,
        }
    )
    return per_product


def payment_mix_report_job(spark: SparkSession, landing_root: str, output_root: str) -> DataFrame:
    """Counts charge records per product and method name, and each method's
    share of the product's records with a known method; writes both tables
    and returns the share table as written."""
    landing_root, output_root = landing_root.rstrip("/"), output_root.rstrip("/")
    methods = scan_payment_methods(spark, f"{landing_root}/payment_methods")
    charges = scan_transactions(spark, f"{landing_root}/transactions").distinct()
    counts = _write(payments.payment_method_counts(charges, methods), f"{output_root}/payment_method_counts")
    shares = _write(
        window_share(counts, ["product_id"], "transaction_count"), f"{output_root}/payment_method_share"
    )
    register_views({"payment_methods": methods, "transactions": charges, "payment_method_counts": counts, "payment_method_share": shares})
    return shares


def subscription_overview_job(spark: SparkSession, landing_root: str, output_root: str) -> DataFrame:
    """Writes the subscription reports from raw extracts: active and cancelled
    per product, never-subscribed and repeat users, active subscriptions and
    price points per place. Returns (report, rows) for what was written."""
    landing_root, output_root = landing_root.rstrip("/"), output_root.rstrip("/")
    subs = scan_subscriptions(spark, f"{landing_root}/subscriptions").distinct().where(F.col("subscription_id").isNotNull())
    users = scan_users(spark, f"{landing_root}/users").distinct().where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
    tariffs = _ladder_as_text(scan_tariffs(spark, f"{landing_root}/tariffs"))
    reports = {
        "active_by_product": subscriptions.active_by_product(subs),
        "cancelled_by_product": subscriptions.cancelled_by_product(subs),
        "never_subscribed_count": subscriptions.never_subscribed_count(users, subs),
        "repeat_subscriber_count": subscriptions.repeat_subscriber_count(subs),
        "active_by_region": geography.active_by_region(subs, users),
        "price_points_by_region": geography.price_points_by_region(subs, users, tariffs),
    }
    written = {name: _write(df, f"{output_root}/{name}") for name, df in reports.items()}
    register_views({"subscriptions": subs, "users": users, "tariffs": tariffs, **written})
    counts = [df.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")) for name, df in written.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
