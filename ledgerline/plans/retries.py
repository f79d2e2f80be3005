"""What followed declined charges: the ladder step tried next, and whether it was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import clean_tariffs, money
from ledgerline.plans.plain_sql import CHARGES, LADDER


def retry_results_by_step(charges: DataFrame, tariffs: DataFrame, window_hours: int = 168) -> DataFrame:
    """Declined charges by the step tried next -> (product_id, step, next_step, declined, paid, paid_rate, paid_amount).

    The retry is the next charge of the same subscription and product, if it
    came within ``window_hours``; without one, ``next_step`` is NULL. A
    declined retry counts as a declined charge of its own.

    Charges are put in order per stretch of ``window_hours``, so a
    subscription charged all the time is spread over many tasks. Only the
    first and last charge of each stretch are compared across its borders.
    """
    keys = ["subscription_id", "product_id"]
    days = -(-window_hours // 24)
    stretch = F.floor(F.datediff("recorded_at", F.lit("1970-01-01")) / days)
    order = ["recorded_at", "transaction_id"]
    following = F.struct("recorded_at", "step", "transaction_status")
    within = Window.partitionBy(*keys, "stretch").orderBy(*order)
    ordered = (
        charges.select(*keys, *order, "step", "transaction_status")
        .withColumn("stretch", stretch)
        .withColumn("next", F.lead(following).over(within))
        .withColumn("opens", F.lag("transaction_id").over(within).isNull())
    )
    # Two rows per stretch at most; the last one finds its successor among them.
    borders = ordered.where(F.col("opens") | F.col("next").isNull()).withColumn(
        "next", F.coalesce("next", F.lead(following).over(Window.partitionBy(*keys).orderBy(*order)))
    )
    inner = ordered.where(~F.col("opens") & F.col("next").isNotNull())
    in_time = F.col("next.recorded_at") <= F.col("recorded_at") + F.make_dt_interval(hours=F.lit(window_hours))
    results = (
        inner.unionByName(borders)
        .where("transaction_status = 0")
        .withColumn("next", F.when(in_time, F.col("next")))
        .groupBy("product_id", "step", F.col("next.step").alias("next_step"))
        .agg(F.count(F.lit(1)).alias("declined"), F.count_if(F.col("next.transaction_status") == 1).alias("paid"))
    )
    prices = clean_tariffs(tariffs).select("product_id", F.col("step").alias("next_step"), "price")
    return results.join(prices, ["product_id", "next_step"], "left").select(
        "product_id",
        "step",
        "next_step",
        "declined",
        "paid",
        (F.col("paid") / F.col("declined")).alias("paid_rate"),
        money(F.coalesce(F.col("price") * F.col("paid"), F.lit(0))).alias("paid_amount"),
    )


RETRY_RESULTS_BY_STEP_SQL = f"""
WITH ordered AS (
  SELECT *, lead(step) OVER w AS after_step, lead(transaction_status) OVER w AS after_status,
         lead(recorded_at) OVER w <= recorded_at + INTERVAL 168 HOUR AS in_time
  FROM {CHARGES} WINDOW w AS (PARTITION BY subscription_id, product_id ORDER BY recorded_at, transaction_id)),
declined AS (
  SELECT product_id, step, CASE WHEN in_time THEN after_step END AS next_step,
         coalesce(in_time AND after_status = 1, false) AS paid
  FROM ordered WHERE transaction_status = 0)
SELECT d.product_id, d.step, d.next_step, count(*), count(*) FILTER (paid), count(*) FILTER (paid) / count(*),
       coalesce(sum(l.price) FILTER (paid), 0)
FROM declined d LEFT JOIN {LADDER} l ON l.product_id = d.product_id AND l.step = d.next_step
GROUP BY ALL
"""
