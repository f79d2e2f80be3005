"""Revenue reports: every charge is worth the price of its ladder step.

Charges must come in de-duplicated (one row per transaction_id). Pricing is a
broadcast join against the small tariff ladder, so the charge table is read
once, filtered and partially aggregated before any shuffle; the shuffles that
remain carry one row per group per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators import money, price_charges, sort_lookup_sized, sum_by, top_k, with_user_key
from ledgerline.operators.pricing import clean_tariffs
from ledgerline.plans.calendar import month_series, not_before
from ledgerline.plans.plain_sql import LADDER, PRICED, user_key


def _with_statuses(charges: DataFrame, statuses: Sequence[int] | None) -> DataFrame:
    if statuses is None:
        return charges
    return charges.where(F.col("transaction_status").isin(list(statuses)))


def revenue_by_product_step(charges: DataFrame, tariffs: DataFrame, statuses: Sequence[int] | None = None) -> DataFrame:
    """Revenue per rung of each product's ladder -> (product_id, step, revenue),
    sorted by product and step. Every status counts unless ``statuses`` is given."""
    priced = price_charges(_with_statuses(charges, statuses).select("product_id", "step", "transaction_status"), tariffs)
    per_step = sum_by(priced, ["product_id", "step"], "price", "revenue")
    return sort_lookup_sized(per_step, ["product_id", "step"])


def revenue_by_product(charges: DataFrame, tariffs: DataFrame, statuses: Sequence[int] | None = None) -> DataFrame:
    """Revenue per product -> (product_id, revenue), sorted by product. It equals
    the per-step report summed per product; a product without a priced charge
    is absent, not zero."""
    priced = price_charges(_with_statuses(charges, statuses).select("product_id", "step", "transaction_status"), tariffs)
    return sort_lookup_sized(sum_by(priced, ["product_id"], "price", "revenue"), ["product_id"])


def paid_revenue_by_product(charges: DataFrame, tariffs: DataFrame, statuses: Sequence[int] = (1,)) -> DataFrame:
    """Revenue per product over charges whose status is in ``statuses`` (paid by default)."""
    return revenue_by_product(charges, tariffs, statuses)


def lowest_revenue_product(revenue: DataFrame) -> DataFrame:
    """The row of a revenue-per-product report with the lowest revenue; ties go
    to the lowest product_id."""
    return top_k(revenue, "revenue", ["product_id"], k=1, descending=False)


def highest_revenue_product(revenue: DataFrame) -> DataFrame:
    """The row with the highest revenue; ties go to the lowest product_id."""
    return top_k(revenue, "revenue", ["product_id"], k=1, descending=True)


def revenue_by_month(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Revenue and charge count per product and calendar month of the charge.
    Undated charges form a NULL month -> (product_id, month, transaction_count, revenue)."""
    priced = price_charges(charges.select("product_id", "step", "transacted_on"), tariffs)
    return priced.groupBy("product_id", month_start("transacted_on").alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("price").alias("revenue")
    )


def net_revenue_by_month(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Paid revenue (status 1) minus refunds and chargebacks (status 2 and 3) per
    month of the charge -> (month, paid, reversed, net). Undated charges drop out."""
    priced = price_charges(
        charges.where(F.col("transacted_on").isNotNull()).select("product_id", "step", "transacted_on", "transaction_status"),
        tariffs,
    )
    zero = F.lit(0).cast("decimal(12,2)")
    status = F.col("transaction_status")
    out = priced.groupBy(month_start("transacted_on").alias("month")).agg(
        F.sum(F.when(status == 1, F.col("price")).otherwise(zero)).alias("paid"),
        F.sum(F.when(status.isin(2, 3), F.col("price")).otherwise(zero)).alias("reversed"),
    )
    return out.withColumn("net", F.col("paid") - F.col("reversed"))


def monthly_recurring_revenue(
    subscriptions: DataFrame,
    tariffs: DataFrame,
    first_month: dt.date = dt.date(2021, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Recurring revenue at each month's end -> (month, active_subscriptions, mrr).

    A subscription counts at month end d when subscribed_on <= d and it is not
    cancelled by d; it is worth its product's step-1 price scaled to 30 days.
    Instead of testing every subscription against every month, each one adds
    its value in the month it starts and removes it in the month it is
    cancelled; a running sum over the (small) per-month totals gives the
    level at each month end.
    """
    step_one = (
        clean_tariffs(tariffs)
        .where(F.col("step") == 1)
        .select("product_id", (F.col("price") * 30 / F.col("access_days")).alias("monthly_value"))
    )
    valued = subscriptions.select("product_id", "subscribed_on", "cancelled_on").join(step_one, "product_id", "inner")
    start = month_start("subscribed_on")
    # Cancelled before or in the month it started: never active at a month end
    # of its own; clamp so the removal never precedes the addition.
    stop = F.when(F.col("cancelled_on").isNotNull(), F.greatest(month_start("cancelled_on"), start))
    # Events before the first reported month only carry a level into it.
    first = F.lit(first_month)
    events = valued.select(
        F.explode(
            F.array(
                F.struct(not_before(start, first).alias("month"), F.lit(1).alias("n"), F.col("monthly_value").alias("v")),
                F.struct(not_before(stop, first).alias("month"), F.lit(-1).alias("n"), (-F.col("monthly_value")).alias("v")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("month").isNotNull() & (F.col("month") <= F.lit(last_month)))
    months = month_series(subscriptions.sparkSession, first_month, last_month).select(
        "month", F.lit(0).alias("n"), F.lit(0).cast(events.schema["v"].dataType).alias("v")
    )
    per_month = months.unionByName(events).groupBy("month").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    # One row per month: an unpartitioned window over a few dozen rows.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "month",
        F.sum("n").over(running).cast("bigint").alias("active_subscriptions"),
        F.sum("v").over(running).cast("double").alias("mrr"),
    )


def top_subscribers_by_revenue(charges: DataFrame, tariffs: DataFrame, subscriptions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the highest billed revenue (every status) ->
    (user_id, revenue, transaction_count, subscriptions); ties go to the
    lower user_id.

    Charges are first totalled per subscription, so a subscription billed
    every day (a hot key) becomes one row before it meets the subscription
    table.
    """
    priced = price_charges(charges.select("subscription_id", "product_id", "step"), tariffs)
    per_sub = priced.groupBy("subscription_id").agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("n"))
    owners = with_user_key(subscriptions.select("subscription_id", "user_code")).where(F.col("user_id").isNotNull())
    per_user = per_sub.join(owners.select("subscription_id", "user_id"), "subscription_id", "inner").groupBy("user_id").agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("n").alias("transaction_count"),
        F.count(F.lit(1)).alias("subscriptions"),
    )
    return top_k(per_user, "revenue", ["user_id"], k=k, descending=True)


REVENUE_BY_PRODUCT_STEP_SQL = f"""
SELECT product_id, step, sum(price) AS revenue
FROM {PRICED} p
GROUP BY product_id, step
ORDER BY product_id, step
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product_id, sum(price) AS revenue
FROM {PRICED} p
GROUP BY product_id
ORDER BY product_id
"""

PAID_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product_id, sum(price) AS revenue
FROM {PRICED} p
WHERE transaction_status = 1
GROUP BY product_id
"""

LOWEST_REVENUE_PRODUCT_SQL = f"""
SELECT product_id, sum(price) AS revenue
FROM {PRICED} p
GROUP BY product_id
ORDER BY revenue ASC NULLS FIRST, product_id
LIMIT 1
"""

HIGHEST_REVENUE_PRODUCT_SQL = f"""
SELECT product_id, sum(price) AS revenue
FROM {PRICED} p
GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 1
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT product_id, CAST(date_trunc('month', transacted_on) AS DATE) AS month,
       count(*) AS transaction_count, sum(price) AS revenue
FROM {PRICED} p
GROUP BY 1, 2
"""

NET_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', transacted_on) AS DATE) AS month,
       coalesce(sum(price) FILTER (WHERE transaction_status = 1), 0) AS paid,
       coalesce(sum(price) FILTER (WHERE transaction_status IN (2, 3)), 0) AS reversed,
       coalesce(sum(price) FILTER (WHERE transaction_status = 1), 0)
         - coalesce(sum(price) FILTER (WHERE transaction_status IN (2, 3)), 0) AS net
FROM {PRICED} p
WHERE transacted_on IS NOT NULL
GROUP BY 1
"""

MONTHLY_RECURRING_REVENUE_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
  FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), valued AS (
  SELECT s.subscribed_on, s.cancelled_on, l.price * 30 / l.access_days AS v
  FROM subscriptions s JOIN {LADDER} l ON s.product_id = l.product_id AND l.step = 1
)
SELECT m.month,
       count(v.v) AS active_subscriptions,
       CAST(coalesce(sum(v.v), 0) AS DOUBLE) AS mrr
FROM months m LEFT JOIN valued v
  ON v.subscribed_on <= m.d AND (v.cancelled_on IS NULL OR v.cancelled_on > m.d)
GROUP BY m.month
"""

TOP_SUBSCRIBERS_BY_REVENUE_SQL = f"""
SELECT {user_key('s.user_code')} AS user_id, sum(p.price) AS revenue,
       count(*) AS transaction_count, count(DISTINCT p.subscription_id) AS subscriptions
FROM {PRICED} p JOIN subscriptions s ON p.subscription_id = s.subscription_id
WHERE {user_key('s.user_code')} IS NOT NULL
GROUP BY 1
ORDER BY revenue DESC, user_id
LIMIT 20
"""

JOIN_TRANSACTION_PRICES_SQL = f"""
SELECT product_id, step, transaction_id, price FROM {PRICED} p
"""

AGG_SUM_BY_SQL = f"""
SELECT product_id, transaction_status, sum(price) AS revenue FROM {PRICED} p GROUP BY 1, 2
"""

WINDOW_SHARE_SQL = f"""
SELECT product_id, step, count(*) AS charges,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM {PRICED} p GROUP BY 1, 2
"""

TOP_K_SQL = f"""
SELECT product_id, step, sum(price) AS revenue FROM {PRICED} p
GROUP BY 1, 2 ORDER BY revenue DESC, product_id, step LIMIT 3
"""
