"""Subscription lifecycle reports: starts, cancellations, churn, retention,
tenure, cross-sell and what users are worth over time.

Month-by-month levels are never computed by testing every subscription
against every month. Each subscription is turned into a few dated events
(start, cancellation), events are counted per month, and running sums over
the small per-month table give the levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators import money, price_charges, with_user_key
from ledgerline.plans.calendar import month_series, not_before
from ledgerline.plans.plain_sql import CHARGES, PRICED, user_key as sql_key


def new_subscriptions_by_month(subscriptions: DataFrame) -> DataFrame:
    """Starts and cancellations per product and calendar month ->
    (product_id, month, started, cancelled, net). Future cancellation dates
    count in their own month; a month with neither is absent."""
    events = subscriptions.select(
        "product_id",
        F.explode(
            F.array(
                F.struct(month_start("subscribed_on").alias("month"), F.lit(1).alias("s"), F.lit(0).alias("c")),
                F.struct(month_start("cancelled_on").alias("month"), F.lit(0).alias("s"), F.lit(1).alias("c")),
            )
        ).alias("e"),
    ).select("product_id", "e.*").where(F.col("month").isNotNull())
    out = events.groupBy("product_id", "month").agg(
        F.sum("s").cast("bigint").alias("started"), F.sum("c").cast("bigint").alias("cancelled")
    )
    return out.withColumn("net", F.col("started") - F.col("cancelled"))


def monthly_churn_rate(
    subscriptions: DataFrame,
    first_month: dt.date = dt.date(2021, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Per month, subscriptions active at its first day and the share of them
    cancelled within it -> (month, active_at_start, new_subscriptions, churned, churn_rate).

    Active at the start of month M means subscribed before M's first day and
    not cancelled before it: the subscription enters the level in the month
    after it starts and leaves it in the month after it is cancelled.
    """
    start_m = month_start("subscribed_on")
    cancel_m = month_start("cancelled_on")
    enters = F.add_months(start_m, 1)
    leaves = F.when(F.col("cancelled_on").isNotNull(), F.greatest(F.add_months(cancel_m, 1), enters))
    churned = F.col("cancelled_on").isNotNull() & (F.col("subscribed_on") < cancel_m)
    # Level changes before the first reported month carry into it; starts and
    # churn before it belong to months that are not reported.
    first = F.lit(first_month)
    events = subscriptions.select(
        F.explode(
            F.array(
                F.struct(not_before(enters, first).alias("month"), F.lit(1).alias("level"), F.lit(0).alias("new"), F.lit(0).alias("churned")),
                F.struct(not_before(leaves, first).alias("month"), F.lit(-1).alias("level"), F.lit(0).alias("new"), F.lit(0).alias("churned")),
                F.struct(start_m.alias("month"), F.lit(0).alias("level"), F.lit(1).alias("new"), F.lit(0).alias("churned")),
                F.struct(
                    F.when(churned, cancel_m).alias("month"), F.lit(0).alias("level"), F.lit(0).alias("new"), F.lit(1).alias("churned")
                ),
            )
        ).alias("e")
    ).select("e.*").where(F.col("month").between(F.lit(first_month), F.lit(last_month)))
    months = month_series(subscriptions.sparkSession, first_month, last_month).select(
        "month", *[F.lit(0).alias(c) for c in ("level", "new", "churned")]
    )
    per_month = months.unionByName(events).groupBy("month").agg(
        F.sum("level").alias("level"), F.sum("new").alias("new"), F.sum("churned").alias("churned")
    )
    # One row per month: an unpartitioned window over a few dozen rows.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.sum("level").over(running).cast("bigint")
    return per_month.select(
        "month",
        active.alias("active_at_start"),
        F.col("new").cast("bigint").alias("new_subscriptions"),
        F.col("churned").cast("bigint").alias("churned"),
        F.when(active > 0, F.col("churned") / active).alias("churn_rate"),
    )


def subscription_cohort_retention(
    subscriptions: DataFrame, max_months: int = 12, through: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Share of each monthly start cohort still uncancelled k months later ->
    (cohort_month, months_since, cohort_size, retained, retention_rate).

    Each subscription is reduced to the first k at whose month end it is no
    longer retained (13 = never within the horizon); counts per (cohort, k)
    are then expanded over the at most max_months + 1 values of k they affect.
    """
    cohort = month_start("subscribed_on")
    lost_at = F.when(
        F.col("cancelled_on").isNull(), F.lit(max_months + 1)
    ).otherwise(
        F.least(
            F.greatest(F.months_between(month_start("cancelled_on"), cohort).cast("int"), F.lit(0)),
            F.lit(max_months + 1),
        )
    )
    per_k = subscriptions.select(cohort.alias("cohort_month"), lost_at.alias("lost_at")).groupBy(
        "cohort_month", "lost_at"
    ).agg(F.count(F.lit(1)).alias("n"))
    sizes = per_k.groupBy("cohort_month").agg(F.sum("n").alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_months))).alias("months_since")
    ).where(F.last_day(F.add_months("cohort_month", F.col("months_since"))) <= F.lit(through))
    lost = (
        per_k.where(F.col("lost_at") <= max_months)
        .select("cohort_month", "n", F.explode(F.sequence(F.col("lost_at"), F.lit(max_months))).alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.sum("n").alias("lost"))
    )
    out = grid.join(lost, ["cohort_month", "months_since"], "left")
    retained = (F.col("cohort_size") - F.coalesce("lost", F.lit(0))).cast("bigint")
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        retained.alias("retained"),
        (retained / F.col("cohort_size")).alias("retention_rate"),
    )


def subscription_tenure_by_product(subscriptions: DataFrame) -> DataFrame:
    """How long cancelled subscriptions lasted, per product ->
    (product_id, cancelled, mean_days, median_days, max_days). The median is
    the smallest tenure that at least half of the tenures do not exceed."""
    tenure = F.datediff("cancelled_on", "subscribed_on")
    ended = subscriptions.where(F.col("cancelled_on").isNotNull() & (F.col("cancelled_on") >= F.col("subscribed_on"))).select(
        "product_id", tenure.alias("days")
    )
    return ended.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cancelled"),
        F.avg("days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def cross_sell_pairs(subscriptions: DataFrame) -> DataFrame:
    """Users holding both products of a pair, at any time ->
    (product_a, product_b, users) with product_a < product_b.

    Users are grouped by the set of products they hold (a set is at most as
    large as the product catalogue), so pairs are expanded once per distinct
    set rather than once per user.
    """
    held = (
        with_user_key(subscriptions.select("user_code", "product_id"))
        .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )
    sets = held.groupBy("user_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    per_set = sets.where(F.size("products") >= 2).groupBy("products").agg(F.count(F.lit(1)).alias("users"))
    pairs = per_set.select(
        "users",
        F.explode(
            F.flatten(
                F.transform(
                    "products",
                    lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(
        F.sum("users").cast("bigint").alias("users")
    )


def returning_subscribers(subscriptions: DataFrame) -> DataFrame:
    """Users who started a new subscription after their first cancellation ->
    (user_id, first_cancelled_on, returned_on, gap_days)."""
    keyed = with_user_key(subscriptions.select("user_code", "subscribed_on", "cancelled_on")).where(
        F.col("user_id").isNotNull()
    )
    first_cancel = (
        keyed.where(F.col("cancelled_on").isNotNull() & (F.col("cancelled_on") >= F.col("subscribed_on")))
        .groupBy("user_id")
        .agg(F.min("cancelled_on").alias("first_cancelled_on"))
    )
    starts = keyed.select("user_id", "subscribed_on").distinct()
    returned = (
        starts.join(first_cancel, "user_id")
        .where(F.col("subscribed_on") > F.col("first_cancelled_on"))
        .groupBy("user_id", "first_cancelled_on")
        .agg(F.min("subscribed_on").alias("returned_on"))
    )
    return returned.withColumn("gap_days", F.datediff("returned_on", "first_cancelled_on").cast("int"))


def subscriber_lifetime_value(charges: DataFrame, tariffs: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per user, paid revenue over all their subscriptions ->
    (user_id, first_subscribed_on, subscriptions, paid_revenue); 0 when none."""
    paid = price_charges(
        charges.where(F.col("transaction_status") == 1).select("subscription_id", "product_id", "step"), tariffs
    )
    per_sub = paid.groupBy("subscription_id").agg(F.sum("price").alias("paid"))
    keyed = with_user_key(subscriptions.select("subscription_id", "user_code", "subscribed_on")).where(
        F.col("user_id").isNotNull()
    )
    out = keyed.join(per_sub, "subscription_id", "left").groupBy("user_id").agg(
        F.min("subscribed_on").alias("first_subscribed_on"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("paid").alias("paid_revenue"),
    )
    return out.withColumn("paid_revenue", money(F.coalesce("paid_revenue", F.lit(0))))


def subscription_charge_gaps(charges: DataFrame) -> DataFrame:
    """Per subscription, the span of its dated charges and the longest gap
    between consecutive distinct charge dates ->
    (subscription_id, charges, first_charge, last_charge, max_gap_days).

    Charges are first counted per (subscription, date); the window then runs
    over distinct dates, which the calendar bounds, even for a subscription
    billed many times a day.
    """
    per_day = (
        charges.where(F.col("transacted_on").isNotNull())
        .groupBy("subscription_id", "transacted_on")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("subscription_id").orderBy("transacted_on")
    gaps = per_day.withColumn("gap", F.datediff("transacted_on", F.lag("transacted_on").over(w)))
    return gaps.groupBy("subscription_id").agg(
        F.sum("n").cast("bigint").alias("charges"),
        F.min("transacted_on").alias("first_charge"),
        F.max("transacted_on").alias("last_charge"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )


def charges_outside_subscription_period(charges: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Charges dated before their subscription started or after it was
    cancelled, per product of the charge -> (product_id, early, late, checked).
    Charges are counted per (subscription, product, date) before the join."""
    per_day = (
        charges.where(F.col("transacted_on").isNotNull())
        .groupBy("subscription_id", "product_id", "transacted_on")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    subs = subscriptions.select("subscription_id", "subscribed_on", "cancelled_on")
    joined = per_day.join(subs, "subscription_id", "inner")
    early = F.col("transacted_on") < F.col("subscribed_on")
    late = (
        F.col("cancelled_on").isNotNull()
        & (F.col("cancelled_on") >= F.col("subscribed_on"))
        & (F.col("cancelled_on") < F.col("transacted_on"))
    )
    out = joined.groupBy("product_id").agg(
        F.sum(F.when(early, F.col("n")).otherwise(0)).cast("bigint").alias("early"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("bigint").alias("late"),
        F.sum("n").cast("bigint").alias("checked"),
    )
    return out.where((F.col("early") > 0) | (F.col("late") > 0))


def late_arrival_report(charges: DataFrame) -> DataFrame:
    """Per arrival day, charges that arrived and those more than a day after
    their business date -> (arrival_day, arrived, late, undated, max_delay_days)."""
    day = F.to_date("recorded_at")
    delay = F.datediff(day, F.col("transacted_on"))
    return charges.select(day.alias("arrival_day"), delay.alias("delay")).groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(F.col("delay") > 1).alias("late"),
        F.count_if(F.col("delay").isNull()).alias("undated"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


NEW_SUBSCRIPTIONS_BY_MONTH_SQL = """
WITH e AS (
  SELECT product_id, CAST(date_trunc('month', subscribed_on) AS DATE) AS month, 1 AS s, 0 AS c FROM subscriptions
  UNION ALL
  SELECT product_id, CAST(date_trunc('month', cancelled_on) AS DATE), 0, 1 FROM subscriptions WHERE cancelled_on IS NOT NULL)
SELECT product_id, month, sum(s) AS started, sum(c) AS cancelled, sum(s) - sum(c) AS net
FROM e GROUP BY 1, 2
"""

MONTHLY_CHURN_RATE_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS e
  FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))
SELECT m.s AS month,
  (SELECT count(*) FROM subscriptions x WHERE x.subscribed_on < m.s AND (x.cancelled_on IS NULL OR x.cancelled_on >= m.s)) AS active_at_start,
  (SELECT count(*) FROM subscriptions x WHERE x.subscribed_on BETWEEN m.s AND m.e) AS new_subscriptions,
  (SELECT count(*) FROM subscriptions x WHERE x.subscribed_on < m.s AND x.cancelled_on BETWEEN m.s AND m.e) AS churned,
  CAST((SELECT count(*) FROM subscriptions x WHERE x.subscribed_on < m.s AND x.cancelled_on BETWEEN m.s AND m.e) AS DOUBLE)
    / nullif((SELECT count(*) FROM subscriptions x WHERE x.subscribed_on < m.s AND (x.cancelled_on IS NULL OR x.cancelled_on >= m.s)), 0) AS churn_rate
FROM months m
"""

SUBSCRIPTION_COHORT_RETENTION_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', subscribed_on) AS DATE) AS cohort_month, cancelled_on FROM subscriptions),
k AS (SELECT range AS k FROM range(0, 13)),
g AS (
  SELECT cohort_month, k.k AS months_since,
         CAST(cohort_month + to_months(CAST(k.k AS INTEGER)) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
  FROM (SELECT DISTINCT cohort_month FROM s) c, k)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, count(*) AS cohort_size,
       count(*) FILTER (WHERE s.cancelled_on IS NULL OR s.cancelled_on > g.d) AS retained,
       (count(*) FILTER (WHERE s.cancelled_on IS NULL OR s.cancelled_on > g.d)) / count(*) AS retention_rate
FROM g JOIN s ON s.cohort_month = g.cohort_month
WHERE g.d <= DATE '2024-12-31'
GROUP BY 1, 2
"""

SUBSCRIPTION_TENURE_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS cancelled, avg(cancelled_on - subscribed_on) AS mean_days,
       CAST(quantile_disc(cancelled_on - subscribed_on, 0.5) AS INTEGER) AS median_days,
       CAST(max(cancelled_on - subscribed_on) AS INTEGER) AS max_days
FROM subscriptions
WHERE cancelled_on IS NOT NULL AND cancelled_on >= subscribed_on
GROUP BY product_id
"""

CROSS_SELL_PAIRS_SQL = f"""
WITH h AS (
  SELECT DISTINCT {sql_key('user_code')} AS k, product_id FROM subscriptions
  WHERE {sql_key('user_code')} IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS users
FROM h a JOIN h b ON a.k = b.k AND a.product_id < b.product_id
GROUP BY 1, 2
"""

RETURNING_SUBSCRIBERS_SQL = f"""
WITH s AS (SELECT {sql_key('user_code')} AS user_id, subscribed_on, cancelled_on FROM subscriptions WHERE {sql_key('user_code')} IS NOT NULL),
f AS (SELECT user_id, min(cancelled_on) AS first_cancelled_on FROM s WHERE cancelled_on >= subscribed_on GROUP BY user_id)
SELECT f.user_id, f.first_cancelled_on, min(s.subscribed_on) AS returned_on,
       CAST(min(s.subscribed_on) - f.first_cancelled_on AS INTEGER) AS gap_days
FROM f JOIN s ON s.user_id = f.user_id AND s.subscribed_on > f.first_cancelled_on
GROUP BY f.user_id, f.first_cancelled_on
"""

SUBSCRIBER_LIFETIME_VALUE_SQL = f"""
WITH s AS (SELECT {sql_key('user_code')} AS user_id, subscription_id, subscribed_on FROM subscriptions WHERE {sql_key('user_code')} IS NOT NULL),
p AS (SELECT subscription_id, sum(price) AS paid FROM {PRICED} WHERE transaction_status = 1 GROUP BY 1)
SELECT s.user_id, min(s.subscribed_on) AS first_subscribed_on, count(*) AS subscriptions,
       coalesce(sum(p.paid), 0) AS paid_revenue
FROM s LEFT JOIN p ON p.subscription_id = s.subscription_id
GROUP BY s.user_id
"""

SUBSCRIPTION_CHARGE_GAPS_SQL = f"""
WITH d AS (SELECT subscription_id, transacted_on, count(*) AS n FROM {CHARGES} WHERE transacted_on IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, transacted_on - lag(transacted_on) OVER (PARTITION BY subscription_id ORDER BY transacted_on) AS gap FROM d)
SELECT subscription_id, sum(n) AS charges, min(transacted_on) AS first_charge, max(transacted_on) AS last_charge,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY subscription_id
"""

CHARGES_OUTSIDE_SUBSCRIPTION_PERIOD_SQL = f"""
SELECT c.product_id,
       count(*) FILTER (WHERE c.transacted_on < s.subscribed_on) AS early,
       count(*) FILTER (WHERE s.cancelled_on IS NOT NULL AND s.cancelled_on >= s.subscribed_on AND s.cancelled_on < c.transacted_on) AS late,
       count(*) AS checked
FROM {CHARGES} c JOIN subscriptions s ON c.subscription_id = s.subscription_id
WHERE c.transacted_on IS NOT NULL
GROUP BY c.product_id
HAVING early > 0 OR late > 0
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(recorded_at AS DATE) AS arrival_day, count(*) AS arrived,
       count(*) FILTER (WHERE CAST(recorded_at AS DATE) - transacted_on > 1) AS late,
       count(*) FILTER (WHERE transacted_on IS NULL) AS undated,
       CAST(max(CAST(recorded_at AS DATE) - transacted_on) AS INTEGER) AS max_delay_days
FROM {CHARGES} GROUP BY 1
"""
