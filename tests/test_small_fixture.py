"""Reports on a small hand-made table set with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import geography, payments, revenue, subscriptions
from tests.fixture import small_tables


@pytest.fixture(scope="module")
def t(spark):
    return small_tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_active_and_cancelled(t):
    assert rows(subscriptions.active_by_product(t["subs"])) == [(1, 2), (2, 2), (3, 1)]
    assert rows(subscriptions.cancelled_by_product(t["subs"])) == [(1, 1), (2, 1)]


def test_user_counts(t, spark):
    # User 4 is the only one nobody subscribes to; '003' names user 3.
    assert rows(subscriptions.never_subscribed_count(t["users"], t["subs"])) == [(1,)]
    assert rows(subscriptions.repeat_subscriber_count(t["subs"])) == [(2,)]
    assert rows(subscriptions.multi_product_subscriber_count(t["subs"])) == [(1,)]
    # A NULL code and a non-numeric code change nothing.
    extra = spark.createDataFrame(
        [(17, None, 1, dt.date(2024, 1, 1), None), (18, "u7", 1, dt.date(2024, 1, 1), None)],
        "subscription_id bigint, user_code string, product_id int, subscribed_on date, cancelled_on date",
    ).selectExpr("*", "CAST(NULL AS DATE) AS next_billing_on", "'ACTIVE' AS subscription_status")
    assert rows(subscriptions.never_subscribed_count(t["users"], t["subs"].unionByName(extra))) == [(1,)]
    assert rows(subscriptions.never_subscribed_count(t["users"], t["subs"].limit(0))) == [(5,)]
    assert rows(subscriptions.repeat_subscriber_count(t["subs"].limit(0))) == [(0,)]
    # Counted as NOT IN does, a NULL code leaves nobody; a non-numeric one still changes nothing.
    for more, absent in ((extra, 0), (extra.where("user_code = 'u7'"), 1)):
        assert rows(subscriptions.never_subscribed_count(t["users"], t["subs"].unionByName(more), null_aware=True)) == [(absent,)]
    assert rows(subscriptions.never_subscribed_count(t["users"], t["subs"].limit(0), null_aware=True)) == [(5,)]


def test_places(t):
    got = {(r.city, r.state): r.active_subscriptions for r in geography.active_by_region(t["subs"], t["users"]).collect()}
    assert got == {("Alfa", "N"): 1, ("Alfa", "S"): 1, ("Beta", "S"): 1, (None, "S"): 1}
    prices = {(float(r.price), r.city, r.state) for r in geography.price_points_by_region(t["subs"], t["users"], t["tariffs"]).collect()}
    assert prices == {(10.0, "Alfa", "N"), (2.5, "Alfa", "N"), (10.0, "Alfa", "S"), (2.5, "Alfa", "S"), (10.0, "Beta", "S"), (1.25, None, "S")}
    by_region = {(r.state, r.city): (r.transaction_count, r.revenue) for r in
                 geography.revenue_by_region(t["charges"], t["tariffs"], t["subs"], t["users"]).collect()}
    assert by_region == {("N", "Alfa"): (2, Decimal("12.50")), ("S", "Alfa"): (2, Decimal("12.50"))}


def test_revenue(t, spark):
    assert rows(revenue.revenue_by_product_step(t["charges"], t["tariffs"])) == [
        (1, 1, Decimal("10.00")), (1, 2, Decimal("5.00")), (2, 1, Decimal("20.00"))]
    per_product = revenue.revenue_by_product(t["charges"], t["tariffs"])
    assert [tuple(r) for r in per_product.collect()] == [(1, Decimal("15.00")), (2, Decimal("20.00"))]
    assert rows(revenue.paid_revenue_by_product(t["charges"], t["tariffs"])) == [(1, Decimal("12.50")), (2, Decimal("20.00"))]
    assert rows(revenue.lowest_revenue_product(per_product)) == [(1, Decimal("15.00"))]
    assert rows(revenue.highest_revenue_product(per_product)) == [(2, Decimal("20.00"))]
    # A tie at 20.00 goes to the lower product id.
    tie = t["charges"].unionByName(spark.createDataFrame(
        [(106, 12, 1, 2, dt.date(2024, 2, 4), 1, 1), (107, 12, 1, 2, dt.date(2024, 2, 5), 1, 1)], t["charges"].schema))
    tied = revenue.revenue_by_product(tie, t["tariffs"])
    assert rows(revenue.lowest_revenue_product(tied)) == [(1, Decimal("20.00"))]
    assert rows(revenue.highest_revenue_product(tied)) == [(1, Decimal("20.00"))]


def test_exact_money(spark, t):
    many = spark.range(1_000_000).select(
        F.col("id").alias("transaction_id"), F.lit(1).cast("int").alias("product_id"), F.lit(1).cast("int").alias("step"),
        F.lit(1).cast("int").alias("transaction_status"))
    ladder = spark.createDataFrame([(1, 1, "plan", "7,99", 30)], "product_id int, step int, step_label string, price string, access_days int")
    assert rows(revenue.revenue_by_product(many, ladder)) == [(1, Decimal("7990000.00"))]


def test_payment_share(t, spark):
    got = {(r.product_id, r.method_name): (r.transaction_count, r.share) for r in payments.payment_method_share(t["charges"], t["methods"]).collect()}
    assert got == {(1, "card"): (2, pytest.approx(2 / 3)), (1, "wallet"): (1, pytest.approx(1 / 3)), (2, "wallet"): (1, 1.0)}
    null_product = t["charges"].unionByName(spark.createDataFrame([(108, 10, None, 1, dt.date(2024, 1, 6), 1, 1)], t["charges"].schema))
    shares = {(r.product_id, r.method_name): r.share for r in payments.payment_method_share(null_product, t["methods"]).collect()}
    assert shares[(None, "card")] is None


def test_payment_share_monthly(t):
    got = {(r.product_id, r.month, r.method_name): r.share for r in payments.payment_method_share_monthly(t["charges"], t["methods"]).collect()}
    assert got == {
        (1, dt.date(2024, 1, 1), "card"): 0.5,
        (1, dt.date(2024, 1, 1), "wallet"): 0.5,
        (1, dt.date(2024, 2, 1), "card"): 1.0,
        (2, None, "wallet"): 1.0,
    }


def test_integrity_on_empty_tables(t):
    from ledgerline.plans import quality

    empty = t["charges"].limit(0)
    got = {r.relation: (r.checked, r.broken) for r in quality.referential_integrity_report(
        empty, t["subs"].limit(0), t["subs"].limit(0).select("subscription_id"), t["users"], t["users"].selectExpr("1 AS product_id"),
        t["tariffs"], t["methods"]).collect()}
    assert all(v == (0, 0) for v in got.values()) and len(got) == 6
