"""Payment method reports.

Method names come from the small payment method lookup. Shares are computed on aggregated counts, never on raw charges:
a window over raw charges would put a whole product into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators import dealt, join_payment_methods, sort_lookup_sized, window_share, with_user_key
from ledgerline.plans.plain_sql import CHARGES


def payment_method_counts(charges: DataFrame, methods: DataFrame) -> DataFrame:
    """Charges per product and method name, any status ->
    (product_id, method_name, transaction_count), sorted by both keys.
    NULL and unknown method codes drop out.

    The name lookup is a broadcast join inside the scan stage, so the only
    shuffle after de-duplication carries partial counts per name.
    """
    named = join_payment_methods(charges.select("product_id", "method_id"), methods)
    counts = named.groupBy("product_id", "method_name").agg(F.count(F.lit(1)).alias("transaction_count"))
    return sort_lookup_sized(counts, ["product_id", "method_name"])


def payment_method_share(charges: DataFrame, methods: DataFrame) -> DataFrame:
    """Each method's fraction of its product's charges with a known method ->
    (product_id, method_name, transaction_count, share); share is NULL for a
    NULL product."""
    counts = payment_method_counts(charges, methods)
    return sort_lookup_sized(window_share(counts, ["product_id"], "transaction_count"), ["product_id", "method_name"])


def payment_method_share_monthly(charges: DataFrame, methods: DataFrame) -> DataFrame:
    """Method mix per product and calendar month of the charge ->
    (product_id, month, method_name, transaction_count, share). Undated
    charges form a NULL month, which is a group like any other; share is
    NULL for a NULL product."""
    named = join_payment_methods(charges.select("product_id", "transacted_on", "method_id"), methods)
    counts = named.groupBy("product_id", month_start("transacted_on").alias("month"), "method_name").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    # A NULL month is a group like any other: only a NULL product blanks the share.
    return window_share(counts, ["product_id", "month"], "transaction_count", blank_when_null=["product_id"])


def payment_failure_rate_by_method(charges: DataFrame, methods: DataFrame) -> DataFrame:
    """Decline rate per method code, missing and unknown codes included ->
    (method_id, method_name, attempts, declined, decline_rate)."""
    per_code = charges.groupBy("method_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("transaction_status") == 0).alias("declined"),
    )
    lookup = methods.select("method_id", "method_name").dropDuplicates(["method_id"])
    return per_code.join(lookup, "method_id", "left").select(
        "method_id",
        "method_name",
        "attempts",
        "declined",
        (F.col("declined") / F.col("attempts")).alias("decline_rate"),
    )


def preferred_method_by_user(charges: DataFrame, subscriptions: DataFrame, methods: DataFrame) -> DataFrame:
    """Each paying user's most used method ->
    (user_id, method_id, method_name, uses, total); ties go to the lowest
    method_id. Charges are counted per (subscription, method) before they are
    traced to users, so a subscription billed every day is one row per method."""
    lookup = methods.select("method_id", "method_name").dropDuplicates(["method_id"])
    known = charges.select("subscription_id", "method_id").join(lookup.select("method_id"), "method_id", "left_semi")
    per_sub = known.groupBy("subscription_id", "method_id").agg(F.count(F.lit(1)).alias("n"))
    owners = with_user_key(subscriptions.select("subscription_id", "user_code")).where(F.col("user_id").isNotNull())
    per_user_method = (
        per_sub.join(owners.select("subscription_id", "user_id"), "subscription_id")
        .groupBy("user_id", "method_id")
        .agg(F.sum("n").alias("uses"))
    )
    best = per_user_method.groupBy("user_id").agg(
        F.max_by(F.struct("method_id", "uses"), F.struct(F.col("uses"), -F.col("method_id"))).alias("best"),
        F.sum("uses").alias("total"),
    )
    return best.select(
        "user_id", F.col("best.method_id").alias("method_id"), F.col("best.uses").cast("bigint").alias("uses"), F.col("total").cast("bigint").alias("total")
    ).join(lookup, "method_id", "inner").select("user_id", "method_id", "method_name", "uses", "total")


def failed_charge_recovery(charges: DataFrame, window_days: int = 7, lots: int | None = None) -> DataFrame:
    """Share of declined charges followed by a paid charge on the same
    subscription within ``window_days`` days (both ends included), per product
    -> (product_id, declined, recovered, recovery_rate).

    Charges are reduced to one row per (subscription, day, product) with its
    declines and whether any was paid; a range window over the following
    ``window_days`` days of the same subscription, all products included,
    tells whether a day's declines were recovered. Even a subscription billed
    many times a day stays a small window partition. ``lots`` is the number of
    tasks for large tables.
    """
    days = (
        dealt(charges.where(F.col("transacted_on").isNotNull()), lots, "subscription_id", "transacted_on", "product_id")
        .groupBy("subscription_id", "transacted_on", "product_id")
        .agg(
            F.max((F.col("transaction_status") == 1).cast("int")).alias("paid"),
            F.count_if(F.col("transaction_status") == 0).alias("declined"),
        )
    )
    ahead = (
        Window.partitionBy("subscription_id")
        .orderBy(F.datediff("transacted_on", F.lit("1970-01-01")))
        .rangeBetween(0, window_days)
    )
    recovered = (F.max("paid").over(ahead) > 0) & F.col("subscription_id").isNotNull()
    out = (
        dealt(days, lots, "subscription_id")
        .withColumn("recovered", recovered)
        .where("declined > 0")
        .groupBy("product_id")
        .agg(
            F.sum("declined").cast("bigint").alias("declined"),
            F.sum(F.when(F.col("recovered"), F.col("declined")).otherwise(0)).cast("bigint").alias("recovered"),
        )
    )
    return out.withColumn("recovery_rate", F.col("recovered") / F.col("declined"))


PAYMENT_METHOD_COUNTS_SQL = f"""
SELECT c.product_id, m.method_name, count(*) AS transaction_count
FROM {CHARGES} c JOIN payment_methods m ON c.method_id = m.method_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

PAYMENT_METHOD_SHARE_SQL = f"""
SELECT product_id, method_name, transaction_count,
       CASE WHEN product_id IS NOT NULL THEN transaction_count / sum(transaction_count) OVER (PARTITION BY product_id) END AS share
FROM ({PAYMENT_METHOD_COUNTS_SQL})
"""

PAYMENT_METHOD_SHARE_MONTHLY_SQL = f"""
SELECT product_id, month, method_name, transaction_count,
       CASE WHEN product_id IS NOT NULL THEN transaction_count / sum(transaction_count) OVER (PARTITION BY product_id, month) END AS share
FROM (
  SELECT c.product_id, CAST(date_trunc('month', c.transacted_on) AS DATE) AS month, m.method_name, count(*) AS transaction_count
  FROM {CHARGES} c JOIN payment_methods m ON c.method_id = m.method_id
  GROUP BY 1, 2, 3)
"""

PAYMENT_FAILURE_RATE_BY_METHOD_SQL = f"""
SELECT c.method_id, any_value(m.method_name) AS method_name, count(*) AS attempts,
       count(*) FILTER (WHERE c.transaction_status = 0) AS declined,
       count(*) FILTER (WHERE c.transaction_status = 0) / count(*) AS decline_rate
FROM {CHARGES} c LEFT JOIN payment_methods m ON c.method_id = m.method_id
GROUP BY c.method_id
"""

FAILED_CHARGE_RECOVERY_SQL = f"""
WITH c AS (SELECT * FROM {CHARGES} WHERE transacted_on IS NOT NULL),
d AS (SELECT * FROM c WHERE transaction_status = 0)
SELECT d.product_id, count(*) AS declined,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM c p WHERE p.subscription_id = d.subscription_id AND p.transaction_status = 1
           AND p.transacted_on BETWEEN d.transacted_on AND d.transacted_on + INTERVAL 7 DAY)) AS recovered,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM c p WHERE p.subscription_id = d.subscription_id AND p.transaction_status = 1
           AND p.transacted_on BETWEEN d.transacted_on AND d.transacted_on + INTERVAL 7 DAY)) / count(*) AS recovery_rate
FROM d GROUP BY d.product_id
"""

PREFERRED_METHOD_BY_USER_SQL = f"""
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(s.user_code), '[0-9]{{1,18}}') THEN CAST(trim(s.user_code) AS BIGINT) END AS user_id,
         c.method_id
  FROM {CHARGES} c
  JOIN subscriptions s ON s.subscription_id = c.subscription_id
  JOIN payment_methods m ON m.method_id = c.method_id),
u AS (SELECT user_id, method_id, count(*) AS uses FROM c WHERE user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(uses) OVER (PARTITION BY user_id) AS total,
             row_number() OVER (PARTITION BY user_id ORDER BY uses DESC, method_id) AS rn FROM u)
SELECT r.user_id, r.method_id, m.method_name, r.uses, r.total
FROM r JOIN payment_methods m ON m.method_id = r.method_id WHERE rn = 1
"""

JOIN_PAYMENT_METHODS_SQL = f"""
SELECT c.method_id, c.transaction_id, m.method_name
FROM {CHARGES} c JOIN payment_methods m ON c.method_id = m.method_id
"""
