"""Laws that relate reports to each other, on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline import runs
from ledgerline.plans import geography, payments, revenue
from ledgerline.tables import LakeTables


def test_active_plus_cancelled_is_every_subscription(spark, sf001):
    subs = LakeTables(spark, sf001).subscriptions()
    total = {r[0]: r[1] for r in subs.groupBy("product_id").count().collect()}
    active = {r[0]: r[1] for r in runs.active_by_product(spark, sf001).collect()}
    cancelled = {r[0]: r[1] for r in runs.cancelled_by_product(spark, sf001).collect()}
    for product, n in total.items():
        assert active.get(product, 0) + cancelled.get(product, 0) == n


def test_revenue_grains_agree(spark, sf001):
    t = LakeTables(spark, sf001)
    per_product = {r.product_id: r.revenue for r in revenue.revenue_by_product(t.charges(), t.tariffs()).collect()}
    per_step = revenue.revenue_by_product_step(t.charges(), t.tariffs()).groupBy("product_id").agg(F.sum("revenue").alias("r"))
    assert {r.product_id: r.r for r in per_step.collect()} == per_product
    per_month = revenue.revenue_by_month(t.charges(), t.tariffs()).groupBy("product_id").agg(F.sum("revenue").alias("r"))
    assert {r.product_id: r.r for r in per_month.collect()} == per_product
    paid = {r.product_id: r.revenue for r in revenue.paid_revenue_by_product(t.charges(), t.tariffs()).collect()}
    assert all(paid[p] <= per_product[p] for p in paid)
    region_total = geography.revenue_by_region(t.charges(), t.tariffs(), t.subscriptions(), t.users()).agg(F.sum("revenue")).first()[0]
    assert region_total <= sum(per_product.values())


def test_shares_sum_to_one(spark, sf001):
    t = LakeTables(spark, sf001)
    for df, keys in (
        (payments.payment_method_share(t.charges(), t.payment_methods()), ["product_id"]),
        (payments.payment_method_share_monthly(t.charges(), t.payment_methods()), ["product_id", "month"]),
    ):
        sums = df.where(F.col("product_id").isNotNull()).groupBy(*keys).agg(F.sum("share").alias("s")).collect()
        assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_multi_product_never_exceeds_repeat(spark, sf001):
    multi = runs.multi_product_subscriber_count(spark, sf001).first()[0]
    repeat = runs.repeat_subscriber_count(spark, sf001).first()[0]
    assert 0 < multi <= repeat


def test_duplicate_report_laws(spark, sf001):
    for r in runs.duplicate_rows_report(spark, sf001).collect():
        assert r.rows >= r.distinct_rows >= r.distinct_keys
        assert r.conflicting_keys == 0


def test_partitioned_write_holds_every_distinct_charge(spark, sf001):
    written = runs.write_transactions_partitioned(spark, sf001).agg(F.sum("rows")).first()[0]
    distinct = LakeTables(spark, sf001).billing_transactions().select("transaction_id").distinct().count()
    assert written == distinct


def test_link_clusters_are_consistent(spark, sf001):
    clusters = runs.link_accounts_by_phone(spark, sf001)
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("m"), F.max("cluster_size").alias("s"))
    for r in sizes.collect():
        assert r.n == r.s and r.m == r.cluster_id
