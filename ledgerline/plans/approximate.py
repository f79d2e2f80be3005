"""Approximate summaries and sampling.

These reports trade exactness for bounded memory: sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) are
built per task and merged, so the state per group is fixed in size however
many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start

# Rank error 1 / accuracy of the quantile sketch (here 0.0001).
QUANTILE_ACCURACY = 10_000


def approx_distinct_payers_by_month(charges: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct subscriptions with a paid charge per month ->
    (month, payers). Copies never change a distinct count, so raw charges
    can be used without de-duplication."""
    paid = charges.where((F.col("transaction_status") == 1) & F.col("transacted_on").isNotNull())
    return paid.groupBy(month_start("transacted_on").alias("month")).agg(
        F.approx_count_distinct("subscription_id", rsd=relative_sd).alias("payers")
    )


def approx_charges_per_subscription_quantiles(charges: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product, the approximate median, 90th and 99th percentile of charges
    per subscription -> (product_id, subscriptions, p50, p90, p99).
    ``charges`` must be de-duplicated."""
    per_sub = charges.groupBy("product_id", "subscription_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_sub.groupBy("product_id").agg(F.count(F.lit(1)).alias("subscriptions"), q.alias("q")).select(
        "product_id",
        "subscriptions",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def sample_transactions_by_product(charges: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the distinct charges of
    every product (NULL product included).

    Each charge is kept when a seeded 64-bit hash of its transaction_id falls
    in the lowest ``fraction`` of the hash range. The decision depends only on
    the id and the seed, not on partitioning or task order, so every product
    stratum is sampled at the same rate and reruns give the same rows.
    ``charges`` must be de-duplicated.
    """
    # The top 53 bits of the hash, scaled to a uniform draw in [0, 1).
    bits = F.shiftrightunsigned(F.xxhash64(F.col("transaction_id"), F.lit(seed)), 11)
    draw = bits.cast("double") / F.lit(float(2**53))
    return charges.where(draw < F.lit(fraction))


APPROX_DISTINCT_PAYERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', transacted_on) AS DATE) AS month, count(DISTINCT subscription_id) AS payers
FROM billing_transactions WHERE transaction_status = 1 AND transacted_on IS NOT NULL GROUP BY 1
"""
