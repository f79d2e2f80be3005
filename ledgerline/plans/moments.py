"""What held at one time: each charge beside its subscription's state of that
day, and users with access to two products on the same days.

Neither compares rows pairwise. A subscription's charges and updates are first
reduced to the days they name, so its ordered scan is bounded by the calendar;
periods of access meet by user and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import with_user_key
from ledgerline.plans.access import paid_access, unbroken_periods
from ledgerline.plans.plain_sql import CHARGES, LADDER, UPDATES, user_key


def charges_with_subscription_state(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Each charge beside the latest update of its subscription before the day of the charge ->
    (transaction_id, subscription_id, transacted_on, transaction_status, update_id, event_type,
    subscription_status, state_product_id, changes_that_day).

    ``changes_that_day`` counts the updates on that very day, of which a date
    can't tell whether they came first. Charges and updates must be free of
    copies; a charge without a date has no state.
    """
    state = F.struct("changed_at", "update_id", "event_type", "subscription_status", F.col("product_id").alias("state_product_id"))
    changed = updates.groupBy("subscription_id", F.to_date("changed_at").alias("transacted_on")).agg(
        F.max(state).alias("state"), F.count("*").alias("changes")
    )
    charged = charges.where("transacted_on is not null").select("subscription_id", "transacted_on").distinct()
    earlier = Window.partitionBy("subscription_id").orderBy("transacted_on").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        changed.unionByName(charged, allowMissingColumns=True)
        .groupBy("subscription_id", "transacted_on")
        .agg(F.max("state").alias("state"), F.coalesce(F.max("changes"), F.lit(0)).alias("changes_that_day"))
        .withColumn("state", F.last("state", ignorenulls=True).over(earlier))
    )
    return charges.join(days, ["subscription_id", "transacted_on"], "left").select(
        "transaction_id",
        "subscription_id",
        "transacted_on",
        "transaction_status",
        "state.update_id",
        "state.event_type",
        "state.subscription_status",
        "state.state_product_id",
        "changes_that_day",
    )


def parallel_access_by_user(charges: DataFrame, tariffs: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Users with paid access to two products on the same days ->
    (user_id, product_a, product_b, common_days, first_common_day, last_common_day).

    A day counts once, whichever and however many subscriptions give access.
    """
    last_day = F.max(F.expr("date_add(transacted_on, days - 1)"))
    bought = (
        paid_access(charges, tariffs)
        .groupBy("subscription_id", "product_id", F.col("transacted_on").alias("first_day"))
        .agg(last_day.alias("last_day"))
    )
    owners = with_user_key(subscriptions).where("user_id is not null").select("subscription_id", "user_id")
    per_user = (
        bought.join(owners, "subscription_id")
        .groupBy("user_id", "product_id", "first_day")
        .agg(F.max("last_day").alias("last_day"), F.count("*").alias("n"))
    )
    months = F.sequence(F.trunc("access_from", "month"), F.trunc("access_until", "month"), F.expr("interval 1 month"))
    by_month = (
        unbroken_periods(per_user, ["user_id", "product_id"])
        .select("*", F.explode(months).alias("month"))
        .select(
            "user_id",
            "month",
            F.struct(
                "product_id",
                F.greatest("access_from", "month").alias("start"),
                F.least("access_until", F.last_day("month")).alias("end"),
            ).alias("period"),
        )
        .groupBy("user_id", "month")
        .agg(F.collect_list("period").alias("periods"))
        .where("size(periods) > 1")
    )
    # A month holds few unbroken periods: one per product, more only where access lapsed.
    later = "filter(periods, b -> b.product_id > a.product_id and b.start <= a.end and b.end >= a.start)"
    common = (
        by_month.select("user_id", "periods", F.explode("periods").alias("a"))
        .select("user_id", "a", F.explode(F.expr(later)).alias("b"))
        .select(
            "user_id",
            F.col("a.product_id").alias("product_a"),
            F.col("b.product_id").alias("product_b"),
            F.greatest("a.start", "b.start").alias("start"),
            F.least("a.end", "b.end").alias("end"),
        )
    )
    return common.groupBy("user_id", "product_a", "product_b").agg(
        F.sum(F.date_diff("end", "start") + 1).alias("common_days"),
        F.min("start").alias("first_common_day"),
        F.max("end").alias("last_common_day"),
    )


CHARGES_WITH_SUBSCRIPTION_STATE_SQL = f"""
SELECT c.transaction_id, c.subscription_id, c.transacted_on, c.transaction_status,
       s.update_id, s.event_type, s.subscription_status, s.product_id AS state_product_id,
       CASE WHEN c.transacted_on IS NOT NULL THEN coalesce(n.changes, 0) END AS changes_that_day
FROM {CHARGES} c
LEFT JOIN (
  SELECT c.transaction_id, max(row(u.changed_at, u.update_id)) AS latest
  FROM {CHARGES} c JOIN {UPDATES} u
    ON u.subscription_id = c.subscription_id AND u.changed_at < CAST(c.transacted_on AS TIMESTAMP)
  GROUP BY 1) l USING (transaction_id)
LEFT JOIN {UPDATES} s ON row(s.changed_at, s.update_id) = l.latest
LEFT JOIN (
  SELECT subscription_id, CAST(changed_at AS DATE) AS day, count(*) AS changes FROM {UPDATES} GROUP BY 1, 2) n
  ON n.subscription_id = c.subscription_id AND n.day = c.transacted_on
"""

# Day by day.
PARALLEL_ACCESS_BY_USER_SQL = f"""
WITH days AS (
  SELECT DISTINCT {user_key("s.user_code")} AS user_id, c.product_id,
         unnest(generate_series(CAST(c.transacted_on AS TIMESTAMP),
                                CAST(c.transacted_on AS TIMESTAMP) + to_days(greatest(coalesce(l.access_days, 1), 1) - 1),
                                INTERVAL 1 DAY)) AS day
  FROM {CHARGES} c
  JOIN {LADDER} l ON l.product_id = c.product_id AND l.step = c.step
  JOIN subscriptions s ON s.subscription_id = c.subscription_id
  WHERE c.transaction_status = 1 AND c.transacted_on IS NOT NULL AND {user_key("s.user_code")} IS NOT NULL)
SELECT a.user_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_days,
       CAST(min(a.day) AS DATE) AS first_common_day, CAST(max(a.day) AS DATE) AS last_common_day
FROM days a JOIN days b ON a.user_id = b.user_id AND a.day = b.day AND a.product_id < b.product_id
GROUP BY 1, 2, 3
"""
