"""Refund proposals: paid charges that bought only days which were already paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import clean_tariffs
from ledgerline.plans.plain_sql import CHARGES, LADDER
from ledgerline.workspace import complete_versions, table_versions

PROPOSAL = "transaction_id bigint, subscription_id bigint, product_id int, transacted_on date, amount decimal(12,2)"


def needless_charges(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Paid charges whose every day was bought by earlier ones ->
    (transaction_id, subscription_id, product_id, transacted_on, amount).

    Earlier charges start no later, so they cover a charge exactly when one of
    them lasts as long. How far earlier days reach is found on one row per
    day, and only charges of one day are put in order among themselves, so a
    subscription with very many charges is spread over its days.
    """
    ladder = clean_tariffs(tariffs).select(
        "product_id", "step", F.col("price").alias("amount"), F.greatest("access_days", F.lit(1)).alias("days")
    )
    keys = ["subscription_id", "product_id", "transacted_on"]
    bought = (
        charges.where((F.col("transaction_status") == 1) & F.col("transacted_on").isNotNull())
        .select("transaction_id", *keys, "step")
        .join(ladder, ["product_id", "step"])
        .withColumn("last_day", F.expr("date_add(transacted_on, days - 1)"))
    )
    before = (Window.unboundedPreceding, -1)
    days = Window.partitionBy("subscription_id", "product_id").orderBy("transacted_on").rowsBetween(*before)
    same_day = Window.partitionBy(*keys).orderBy("transaction_id").rowsBetween(*before)
    reached = (
        bought.groupBy(*keys)
        .agg(F.max("last_day").alias("last_day"))
        .select(*keys, F.max("last_day").over(days).alias("reached"))
    )
    return (
        bought.withColumn("reached_today", F.max("last_day").over(same_day))
        .join(reached, keys)
        .where(F.greatest("reached", "reached_today") >= F.col("last_day"))
        .select("transaction_id", *keys, "amount")
    )


def read_proposals(spark: SparkSession, path: str) -> DataFrame:
    """All proposals that finished runs have written."""
    folders = complete_versions(spark, path)
    return spark.read.schema(PROPOSAL).parquet(*folders) if folders else spark.createDataFrame([], PROPOSAL)


def propose_refunds(spark: SparkSession, charges: DataFrame, tariffs: DataFrame, path: str) -> DataFrame:
    """Writes the needless charges that no earlier run has proposed; returns all proposals.

    Each run has a folder of its own, which counts once it is complete, so a
    run that was stopped is simply repeated.
    """
    known = read_proposals(spark, path).select("transaction_id")
    new = needless_charges(charges, tariffs).join(known, "transaction_id", "left_anti")
    new.write.parquet(table_versions(spark, path)[1])
    return read_proposals(spark, path)


REFUND_PROPOSALS_SQL = f"""
WITH bought AS (
  SELECT c.transaction_id, c.subscription_id, c.product_id, c.transacted_on, l.price AS amount,
         c.transacted_on + CAST(greatest(l.access_days, 1) - 1 AS INTEGER) AS last_day
  FROM {CHARGES} c JOIN {LADDER} l ON c.product_id = l.product_id AND c.step = l.step
  WHERE c.transaction_status = 1 AND c.transacted_on IS NOT NULL)
SELECT transaction_id, subscription_id, product_id, transacted_on, amount FROM bought
QUALIFY last_day <= max(last_day) OVER (
  PARTITION BY subscription_id, product_id ORDER BY transacted_on, transaction_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
