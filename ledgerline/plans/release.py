"""Users and subscriptions prepared for sharing outside the company.

Identities become keyed tokens, and no combination of gender, age band and
state is released that fewer than ``k`` users share.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import spread_join, with_user_key
from ledgerline.plans.geography import normalize_user_profiles

TRAITS = ["gender", "age_band", "state"]


def keyed_token(value: str, secret: bytes) -> Column:
    """HMAC-SHA256 of a column's text: stable under one secret, untraceable without it.

    The key is part of the query plan, so keep plans and event logs of this job inside.
    """
    if not secret:
        raise ValueError("an empty secret lets anyone compute the tokens")
    key = (secret if len(secret) <= 64 else sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.col(value).cast("string").cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def _same_traits(left: DataFrame, right: DataFrame) -> Column:
    """NULL is a value like any other."""
    return reduce(Column.__and__, (left[name].eqNullSafe(right[f"old_{name}"]) for name in TRAITS))


def anonymous_profiles(users: DataFrame, k: int = 10) -> DataFrame:
    """Users with their traits, or none of them where fewer than ``k`` share these ->
    (user_id, gender, age_band, state). ``users`` must hold one row per user_id.

    If fewer than ``k`` users end up without any trait, they are left out.
    """
    age_band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    profiles = normalize_user_profiles(users).select("user_id", "gender", age_band, "state")
    # Everything below is decided on the few combinations that exist, not on users.
    shown = [F.when(F.col("users") >= k, F.col(name)).alias(name) for name in TRAITS]
    combinations = profiles.groupBy(*TRAITS).agg(F.count("*").alias("users")).select(
        *(F.col(name).alias(f"old_{name}") for name in TRAITS), *shown, "users"
    )
    hidden = F.coalesce(*(F.col(name).cast("string") for name in TRAITS)).isNull()
    n_hidden = combinations.where(hidden).agg(F.coalesce(F.sum("users"), F.lit(0))).first()[0]
    released = combinations if n_hidden >= k else combinations.where(~hidden)
    return profiles.join(released, _same_traits(profiles, released)).select(
        profiles["user_id"], *(released[name] for name in TRAITS)
    )


def release_anonymous_users(
    spark: SparkSession, users: DataFrame, subscriptions: DataFrame, path: str, secret: bytes, k: int = 10
) -> DataFrame:
    """Writes the ``users`` and ``subscriptions`` releases under ``path``; returns the released users.

    Rows are dealt and sorted by token, so that their order tells nothing
    either. Subscriptions of users who are not released are left out.
    """
    token = keyed_token("user_id", secret).alias("user_token")
    profiles = anonymous_profiles(users, k).select(token, *TRAITS)
    profiles.repartition("user_token").sortWithinPartitions("user_token").write.parquet(f"{path}/users")
    released = spark.read.parquet(f"{path}/users")
    owned = with_user_key(subscriptions).where("user_id is not null").select(
        token, "subscription_id", "product_id", "subscribed_on", "cancelled_on", "subscription_status"
    )
    shared = spread_join(owned, released.select("user_token"), ["user_token"], "subscription_id", "left_semi")
    shared.drop("subscription_id").repartition("user_token", "subscribed_on").sortWithinPartitions(
        "user_token", "subscribed_on"
    ).write.parquet(f"{path}/subscriptions")
    return released
