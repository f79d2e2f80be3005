"""The nightly billing run: what to charge each due subscription, and how."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import wall_clock
from ledgerline.operators import clean_tariffs
from ledgerline.plans.plain_sql import CHARGES, LADDER


def charge_requests(subscriptions: DataFrame, transactions: DataFrame, tariffs: DataFrame, as_of: dt.date) -> DataFrame:
    """Due subscriptions with the ladder step to try ->
    (subscription_id, product_id, step, amount, method_id); no step where the product has no ladder.

    After a decline of the same product the next higher step is tried, which
    is the smaller plan; after anything else, or at the ladder's end, the
    first one. ``transactions`` may hold copies: only the last attempt counts.
    """
    midnight = wall_clock(dt.datetime.combine(as_of, dt.time()))
    attempt = F.struct("product_id", "step", "transaction_status", "method_id")
    # One row per subscription before the join, however often it was charged.
    last = (
        transactions.where(F.col("recorded_at") < midnight)
        .groupBy("subscription_id")
        .agg(F.max_by(attempt, F.struct("recorded_at", "transaction_id")).alias("last"))
    )
    ladders = (
        clean_tariffs(tariffs)
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("step", F.col("price").alias("amount")))).alias("ladder"))
    )
    due = subscriptions.where(F.col("cancelled_on").isNull() & (F.col("next_billing_on") <= F.lit(as_of)))
    declined = (F.col("last.transaction_status") == 0) & (F.col("last.product_id") == F.col("product_id"))
    further = F.when(declined, F.get(F.filter("ladder", lambda rung: rung["step"] > F.col("last.step")), F.lit(0)))
    return (
        due.select("subscription_id", "product_id")
        .join(last, "subscription_id", "left")
        .join(ladders, "product_id", "left")
        .withColumn("rung", F.coalesce(further, F.get("ladder", F.lit(0))))
        .select("subscription_id", "product_id", "rung.step", "rung.amount", F.col("last.method_id").alias("method_id"))
    )


def billing_run(
    spark: SparkSession, subscriptions: DataFrame, transactions: DataFrame, tariffs: DataFrame, path: str, as_of: dt.date
) -> DataFrame:
    """Writes the requests of the run date, and due subscriptions without a ladder to a rejects table.

    Both replace what an earlier run of the same date wrote, and leave other
    dates alone. Returns the date's requests as written.
    """
    requests = charge_requests(subscriptions, transactions, tariffs, as_of)
    parts = {"requests": requests.where("step is not null"), "rejects": requests.where("step is null").select("subscription_id", "product_id")}
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{path}/{name}/run_date={as_of}")
    return spark.read.parquet(f"{path}/requests/run_date={as_of}")


BILLING_RUN_SQL = f"""
WITH last AS (
  SELECT subscription_id,
         arg_max(row(product_id, step, transaction_status, method_id), row(recorded_at, transaction_id)) AS a
  FROM {CHARGES} WHERE recorded_at < TIMESTAMP '2025-01-01' GROUP BY 1),
due AS (
  SELECT s.subscription_id, s.product_id, a[1] AS product_tried, a[2] AS step_tried, a[3] AS status, a[4] AS method_id
  FROM subscriptions s LEFT JOIN last USING (subscription_id)
  WHERE s.cancelled_on IS NULL AND s.next_billing_on <= DATE '2025-01-01'),
chosen AS (
  SELECT d.subscription_id, d.product_id, d.method_id,
         coalesce(min(l.step) FILTER (d.status = 0 AND d.product_tried = d.product_id AND l.step > d.step_tried), min(l.step)) AS step
  FROM due d JOIN {LADDER} l ON l.product_id = d.product_id
  GROUP BY ALL)
SELECT c.subscription_id, c.product_id, c.step, l.price AS amount, c.method_id
FROM chosen c JOIN {LADDER} l ON l.product_id = c.product_id AND l.step = c.step
"""
