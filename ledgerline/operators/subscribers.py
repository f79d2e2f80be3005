"""Joins between subscriptions, users and lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import user_key
from ledgerline.operators.pricing import clean_tariffs
from ledgerline.operators.spread import spread_join


def with_user_key(subscriptions: DataFrame, name: str = "user_id") -> DataFrame:
    """Adds the numeric user key read from ``user_code`` (NULL when it names no
    number)."""
    return subscriptions.withColumn(name, user_key("user_code"))


def join_subscribers(
    subscriptions: DataFrame, users: DataFrame, user_columns=("city", "state"), spread_by: str | None = None
) -> DataFrame:
    """Inner join of subscriptions to their user by numeric key.

    ``users`` must hold one row per user_id. Codes that name no number or no
    user drop out. Both sides grow with the data, so the join is left to a
    shuffle. With ``spread_by``, a column that tells a user's subscriptions
    apart, an account that owns very many of them is dealt to several tasks.
    """
    subs = subscriptions if "user_id" in subscriptions.columns else with_user_key(subscriptions)
    subs, owners = subs.where(F.col("user_id").isNotNull()), users.select("user_id", *user_columns)
    if spread_by is None:
        return subs.join(owners, "user_id", "inner")
    return spread_join(subs, owners, ["user_id"], spread_by)


def join_price_ladder(places: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Every ladder step of each row's product (a product-only join, so one row
    becomes one row per step). Apply it to de-duplicated input."""
    ladder = clean_tariffs(tariffs).select("product_id", "step", "price")
    return places.join(ladder, "product_id", "inner")


def join_payment_methods(charges: DataFrame, methods: DataFrame) -> DataFrame:
    """Inner lookup of the method name; NULL and unknown method codes drop out."""
    lookup = methods.select("method_id", "method_name").dropDuplicates(["method_id"])
    return charges.join(lookup, "method_id", "inner")


def users_without_subscription(users: DataFrame, subscriptions: DataFrame, null_aware: bool = False) -> DataFrame:
    """Users whose user_id no subscription's key equals, of any status.

    By default this is NOT EXISTS: codes that name no number match nobody,
    and a NULL code does not empty the result. With ``null_aware`` NULLs count
    as in SQL ``NOT IN``: one NULL code leaves no user, and a user without an
    id is returned only if there are no subscriptions at all. The anti join
    shuffles both sides on the key, so neither has to fit in memory.
    """
    keys = (
        with_user_key(subscriptions)
        .select(F.col("user_id").alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    absent = users.join(keys, users["user_id"] == keys["key"], "left_anti")
    if not null_aware:
        return absent
    codes, named = subscriptions.agg(F.count(F.lit(1)), F.count("user_code")).first()
    if named < codes:
        return users.limit(0)
    return absent.where(F.col("user_id").isNotNull()) if codes else users
