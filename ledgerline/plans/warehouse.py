"""Star schema for analysts: charges as facts, with user, product, method and date dimensions.

Every dimension has a member -1 for what is unknown, so a report that joins
facts to dimensions never loses a charge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import clean_tariffs, spread_join, with_user_key
from ledgerline.plans.geography import normalize_user_profiles
from ledgerline.plans.plain_sql import CHARGES, LADDER, user_key
from ledgerline.tables import LakeTables
from ledgerline.workspace import file_system, table_versions

UNKNOWN = -1
#: Dimension tables and the key that each shares with the facts.
DIMENSIONS = {"users": "user_key", "products": "product_key", "methods": "method_key", "dates": "date_key"}


def _known_or_unknown(key: str) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN)).alias(key)


def date_key(day: str) -> Column:
    """A date as the number yyyymmdd."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def _dimension(members: DataFrame, key: str) -> DataFrame:
    """One row per key, and one for the unknown member, whose other columns are NULL."""
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN).cast(members.schema[key].dataType).alias(key))
    known = members.where(F.col(key) != UNKNOWN).dropDuplicates([key])
    return known.unionByName(unknown, allowMissingColumns=True)


def dimensions(tables: LakeTables) -> dict[str, DataFrame]:
    """The dimension tables by name."""
    users = normalize_user_profiles(tables.users()).withColumnRenamed("user_id", "user_key").drop("phone_digits")
    products = tables.products().select(F.col("product_id").alias("product_key"), "product_name", "product_description")
    methods = tables.payment_methods().select(F.col("method_id").alias("method_key"), "method_name")
    days = tables.billing_transactions().select(F.col("transacted_on").alias("day")).distinct()
    dates = days.select(
        date_key("day").alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.weekday("day").alias("weekday"),
    )
    members = {"users": users, "products": products, "methods": methods, "dates": dates}
    return {name: _dimension(members[name], key) for name, key in DIMENSIONS.items()}


def charge_facts(tables: LakeTables, members: dict[str, DataFrame]) -> DataFrame:
    """One row per charge with its dimension keys and amount (NULL without a tariff)."""
    users = members["users"].select(F.col("user_key").alias("user_id"))
    owned = with_user_key(tables.subscriptions()).select("subscription_id", "user_id").where("user_id is not null")
    # An account may own, and a subscription may be charged for, a large share of all rows.
    owners = (
        spread_join(owned, users, ["user_id"], "subscription_id", "left_semi")
        .groupBy("subscription_id")
        .agg(F.min("user_id").alias("user_key"))
    )
    ladder = clean_tariffs(tables.tariffs()).select("product_id", "step", F.col("price").alias("amount"))
    products = members["products"].select("product_key", F.col("product_key").alias("product_id"))
    methods = members["methods"].select("method_key", F.col("method_key").alias("method_id"))
    return (
        spread_join(tables.charges(), owners, ["subscription_id"], "transaction_id", "left")
        .join(ladder, ["product_id", "step"], "left")
        .join(products, "product_id", "left")
        .join(methods, "method_id", "left")
        .withColumn("date_key", date_key("transacted_on"))
        .select(
            "transaction_id",
            "subscription_id",
            *(_known_or_unknown(key) for key in DIMENSIONS.values()),
            "step",
            "transaction_status",
            "amount",
        )
    )


def check_keys(facts: DataFrame, members: dict[str, DataFrame]) -> None:
    """Raises a ValueError if a key of the facts is missing from its dimension."""
    for name, key in DIMENSIONS.items():
        lost = facts.select(key).distinct().join(members[name], key, "left_anti").limit(5).collect()
        if lost:
            raise ValueError(f"{key} not in the {name} dimension: {[row[0] for row in lost]}")


def build_warehouse(spark: SparkSession, tables: LakeTables, path: str) -> DataFrame:
    """Builds a new version of the warehouse under ``path``; returns its fact table as written.

    Facts are checked against the written dimensions. Only then is the version
    marked complete, so readers never see one that is unfinished or broken.
    """
    _, version = table_versions(spark, path)
    for name, members in dimensions(tables).items():
        members.write.parquet(f"{version}/{name}")
    written = {name: spark.read.parquet(f"{version}/{name}") for name in DIMENSIONS}
    charge_facts(tables, written).write.parquet(f"{version}/charges")
    facts = spark.read.parquet(f"{version}/charges")
    check_keys(facts, written)
    fs, marker = file_system(spark, f"{version}/_SUCCESS")
    fs.create(marker, False).close()
    return facts


def read_warehouse(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table (``charges`` or a dimension) of the newest complete version."""
    version, _ = table_versions(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete warehouse under {path}")
    return spark.read.parquet(f"{version}/{table}")


CHARGE_FACTS_SQL = f"""
WITH owners AS (
  SELECT subscription_id, min(user_id) AS user_id
  FROM (SELECT subscription_id, {user_key("user_code")} AS user_id FROM subscriptions)
  WHERE user_id IN (SELECT user_id FROM user_accounts)
  GROUP BY 1)
SELECT c.transaction_id, c.subscription_id, coalesce(o.user_id, -1) AS user_key,
       CASE WHEN c.product_id IN (SELECT product_id FROM products) THEN c.product_id ELSE -1 END AS product_key,
       CASE WHEN c.method_id IN (SELECT method_id FROM payment_methods) THEN c.method_id ELSE -1 END AS method_key,
       coalesce(CAST(strftime(c.transacted_on, '%Y%m%d') AS INT), -1) AS date_key,
       c.step, c.transaction_status, l.price AS amount
FROM {CHARGES} c
LEFT JOIN owners o USING (subscription_id)
LEFT JOIN {LADDER} l ON l.product_id = c.product_id AND l.step = c.step
"""
