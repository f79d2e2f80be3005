"""Pricing of charges by the tariff ladder.

A charge has no amount of its own: it names a product and a ladder step, and
is worth that step's price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import decimal_comma


def clean_tariffs(tariffs: DataFrame) -> DataFrame:
    """One row per (product_id, step) with the price text parsed exactly.

    Rows equal in (product_id, step) are copies, so keeping one per key never
    counts a charge twice. ``price_text`` keeps the source text.
    """
    return tariffs.dropDuplicates(["product_id", "step"]).select(
        "product_id",
        "step",
        "step_label",
        F.col("price").alias("price_text"),
        decimal_comma("price").alias("price"),
        "access_days",
    )


def price_charges(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Inner join of charges to their step's price (adds ``price``).

    Charges whose (product_id, step) has no tariff, NULL product included,
    drop out. Spark copies the cleaned ladder to every executor while it is
    below its broadcast threshold, and shuffles both sides once it is not.
    """
    ladder = clean_tariffs(tariffs).select("product_id", "step", "price")
    return charges.join(ladder, ["product_id", "step"], "inner")


def unpriced_charges(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Charges that no tariff row prices; a NULL product is always unpriced."""
    ladder = clean_tariffs(tariffs).select("product_id", "step")
    return charges.join(ladder, ["product_id", "step"], "left_anti")
