"""Subscription reports: activity, cancellations and who subscribes.

Active means "no cancellation date", whatever the status text says; a
cancellation date in the future already counts as cancelled. Users are
identified by the numeric key read from the text user code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import status_key, user_key
from ledgerline.operators import count_by, users_without_subscription, with_user_key
from ledgerline.plans.plain_sql import USERS, user_key as sql_key


def filter_active(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions without a cancellation date."""
    return subscriptions.where(F.col("cancelled_on").isNull())


def filter_cancelled(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with a cancellation date: the exact complement of the active ones."""
    return subscriptions.where(F.col("cancelled_on").isNotNull())


def filter_repeat_subscribers(subscriptions: DataFrame, more_than: int = 1) -> DataFrame:
    """User keys with more than ``more_than`` subscription rows -> (user_id, subscriptions)."""
    keyed = with_user_key(subscriptions.select("user_code")).where(F.col("user_id").isNotNull())
    return count_by(keyed, ["user_id"], "subscriptions").where(F.col("subscriptions") > more_than)


def active_by_product(subscriptions: DataFrame) -> DataFrame:
    """Active subscriptions per product -> (product_id, active_subscriptions)."""
    return count_by(filter_active(subscriptions.select("product_id", "cancelled_on")), ["product_id"], "active_subscriptions")


def cancelled_by_product(subscriptions: DataFrame) -> DataFrame:
    """Cancelled subscriptions per product -> (product_id, cancelled_subscriptions)."""
    return count_by(filter_cancelled(subscriptions.select("product_id", "cancelled_on")), ["product_id"], "cancelled_subscriptions")


def never_subscribed_count(users: DataFrame, subscriptions: DataFrame, null_aware: bool = False) -> DataFrame:
    """Distinct users that no subscription of any status names -> one row (user_count).
    With ``null_aware``, one NULL code makes it 0, as SQL ``NOT IN`` does."""
    absent = users_without_subscription(users.select("user_id"), subscriptions.select("user_code"), null_aware)
    return absent.agg(F.count_distinct("user_id").alias("user_count"))


def repeat_subscriber_count(subscriptions: DataFrame) -> DataFrame:
    """Users with two or more subscription rows, cancelled ones included -> one row (user_count)."""
    return filter_repeat_subscribers(subscriptions).agg(F.count(F.lit(1)).alias("user_count"))


def multi_product_subscriber_count(subscriptions: DataFrame) -> DataFrame:
    """Users who subscribed to two or more different products -> one row (user_count).

    Distinct (user, product) pairs are formed first, so the per-user count
    that follows is a plain count over a partially aggregated input.
    """
    pairs = (
        with_user_key(subscriptions.select("user_code", "product_id"))
        .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )
    return (
        pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
        .where(F.col("products") >= 2)
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def clean_user_key(subscriptions: DataFrame) -> DataFrame:
    """Each subscription's text user code beside its numeric key ->
    (subscription_id, user_code, user_id)."""
    return subscriptions.select("subscription_id", "user_code", user_key("user_code").alias("user_id"))


def billing_due_subscriptions(subscriptions: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), horizon_days: int = 7) -> DataFrame:
    """Active subscriptions due for billing by ``as_of + horizon_days`` ->
    (subscription_id, user_id, product_id, next_billing_on, days_overdue).
    days_overdue is negative when the date is still ahead; status is not consulted."""
    limit = F.date_add(F.lit(as_of), horizon_days)
    due = subscriptions.where(
        F.col("cancelled_on").isNull() & F.col("next_billing_on").isNotNull() & (F.col("next_billing_on") <= limit)
    )
    return due.select(
        "subscription_id",
        user_key("user_code").alias("user_id"),
        "product_id",
        "next_billing_on",
        F.datediff(F.lit(as_of), F.col("next_billing_on")).cast("int").alias("days_overdue"),
    )


def status_consistency_report(subscriptions: DataFrame) -> DataFrame:
    """Status text against presence of a cancellation date ->
    (status_key, has_cancellation, subscriptions)."""
    return subscriptions.groupBy(
        status_key("subscription_status").alias("status_key"),
        F.col("cancelled_on").isNotNull().alias("has_cancellation"),
    ).agg(F.count(F.lit(1)).alias("subscriptions"))


def subscription_date_anomalies(subscriptions: DataFrame, snapshot_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Subscriptions whose dates contradict each other or the snapshot day ->
    (subscription_id, kind), one row per kind that applies. One pass: every
    rule becomes an optional label, and the labels that apply are exploded."""
    snap = F.lit(snapshot_day)
    start, cancel, next_bill = F.col("subscribed_on"), F.col("cancelled_on"), F.col("next_billing_on")
    kinds = F.array(
        F.when(cancel < start, F.lit("cancel_before_start")),
        F.when(cancel > snap, F.lit("future_cancellation")),
        F.when(cancel.isNull() & next_bill.isNull(), F.lit("active_without_next_billing")),
        F.when(cancel.isNotNull() & next_bill.isNotNull(), F.lit("cancelled_with_next_billing")),
        F.when(start > snap, F.lit("start_after_snapshot")),
    )
    return subscriptions.select(
        "subscription_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind")
    )


def unknown_user_codes(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Raw user codes that name no user -> (user_code, reason, subscriptions).
    reason is 'no_key' when the code is not a number and 'no_user' when no
    user has that key. Codes are counted first, so the join sees one row per
    distinct code."""
    codes = subscriptions.groupBy("user_code").agg(F.count(F.lit(1)).alias("subscriptions"))
    keyed = codes.withColumn("key", user_key("user_code"))
    known = users.select(F.col("user_id").alias("key")).distinct()
    matched = keyed.join(known.withColumn("_known", F.lit(True)), "key", "left")
    return matched.where(F.col("_known").isNull()).select(
        "user_code",
        F.when(F.col("key").isNull(), F.lit("no_key")).otherwise(F.lit("no_user")).alias("reason"),
        "subscriptions",
    )


ACTIVE_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS active_subscriptions
FROM subscriptions WHERE cancelled_on IS NULL GROUP BY product_id
"""

CANCELLED_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS cancelled_subscriptions
FROM subscriptions WHERE cancelled_on IS NOT NULL GROUP BY product_id
"""

NEVER_SUBSCRIBED_COUNT_SQL = f"""
SELECT count(DISTINCT u.user_id) AS user_count
FROM {USERS} u
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE {sql_key('s.user_code')} = u.user_id)
"""

REPEAT_SUBSCRIBER_COUNT_SQL = f"""
SELECT count(*) AS user_count FROM (
  SELECT {sql_key('user_code')} AS k FROM subscriptions
  WHERE {sql_key('user_code')} IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1)
"""

MULTI_PRODUCT_SUBSCRIBER_COUNT_SQL = f"""
SELECT count(*) AS user_count FROM (
  SELECT {sql_key('user_code')} AS k FROM subscriptions
  WHERE {sql_key('user_code')} IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT product_id) >= 2)
"""

CLEAN_USER_KEY_SQL = f"""
SELECT subscription_id, user_code, {sql_key('user_code')} AS user_id FROM subscriptions
"""

BILLING_DUE_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, {sql_key('user_code')} AS user_id, product_id, next_billing_on,
       CAST(DATE '2025-01-01' - next_billing_on AS INTEGER) AS days_overdue
FROM subscriptions
WHERE cancelled_on IS NULL AND next_billing_on IS NOT NULL
  AND next_billing_on <= DATE '2025-01-01' + INTERVAL 7 DAY
"""

STATUS_CONSISTENCY_REPORT_SQL = """
SELECT upper(regexp_replace(subscription_status, '^\\s+|\\s+$', '', 'g')) AS status_key,
       cancelled_on IS NOT NULL AS has_cancellation, count(*) AS subscriptions
FROM subscriptions GROUP BY 1, 2
"""

SUBSCRIPTION_DATE_ANOMALIES_SQL = """
SELECT subscription_id, 'cancel_before_start' AS kind FROM subscriptions WHERE cancelled_on < subscribed_on
UNION ALL SELECT subscription_id, 'future_cancellation' FROM subscriptions WHERE cancelled_on > DATE '2024-12-31'
UNION ALL SELECT subscription_id, 'active_without_next_billing' FROM subscriptions WHERE cancelled_on IS NULL AND next_billing_on IS NULL
UNION ALL SELECT subscription_id, 'cancelled_with_next_billing' FROM subscriptions WHERE cancelled_on IS NOT NULL AND next_billing_on IS NOT NULL
UNION ALL SELECT subscription_id, 'start_after_snapshot' FROM subscriptions WHERE subscribed_on > DATE '2024-12-31'
"""

UNKNOWN_USER_CODES_SQL = f"""
SELECT user_code,
       CASE WHEN {sql_key('user_code')} IS NULL THEN 'no_key' ELSE 'no_user' END AS reason,
       count(*) AS subscriptions
FROM subscriptions s
WHERE {sql_key('s.user_code')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = {sql_key('s.user_code')})
GROUP BY user_code
"""

FILTER_ACTIVE_SQL = "SELECT subscription_id, product_id, cancelled_on FROM subscriptions WHERE cancelled_on IS NULL"

FILTER_CANCELLED_SQL = "SELECT subscription_id, product_id, cancelled_on FROM subscriptions WHERE cancelled_on IS NOT NULL"

FILTER_REPEAT_SUBSCRIBERS_SQL = f"""
SELECT {sql_key('user_code')} AS user_id, count(*) AS subscriptions FROM subscriptions
WHERE {sql_key('user_code')} IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

AGG_COUNT_BY_SQL = "SELECT product_id, subscription_status, count(*) AS subscriptions FROM subscriptions GROUP BY 1, 2"

AGG_COUNT_NON_NULL_SQL = "SELECT count(cancelled_on) AS cancelled FROM subscriptions"

AGG_DISTINCT_SQL = "SELECT DISTINCT user_code, product_id FROM subscriptions"

ANTI_JOIN_SUBSCRIBERS_SQL = f"""
SELECT DISTINCT u.user_id FROM user_accounts u
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE {sql_key('s.user_code')} = u.user_id)
"""
