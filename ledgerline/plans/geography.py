"""Reports by place: where subscribers live and what they pay there.

Places are the (city, state) text stored on a user, compared exactly; city
names repeat across states, so a place is always the pair. Charges and
subscriptions are aggregated down to one row per subscription or per user
before they meet the user table, so a reseller holding a large share of all
subscriptions, or a subscription billed every day, never turns into a hot
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import digits_only, gender_code, place_key, state_key
from ledgerline.operators import join_price_ladder, join_subscribers, money, price_charges, top_k, with_user_key
from ledgerline.plans.plain_sql import LADDER, PRICED, USERS, user_key as sql_key
from ledgerline.plans.subscriptions import filter_active


def _charges_per_user(priced: DataFrame, subscriptions: DataFrame, extra_keys=()) -> DataFrame:
    """Priced charges totalled per subscription, then traced to the owner's
    key and totalled per user -> (user_id, *extra_keys, transaction_count, revenue)."""
    per_sub = priced.groupBy("subscription_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("price").alias("revenue")
    )
    owners = with_user_key(subscriptions.select("subscription_id", "user_code")).where(F.col("user_id").isNotNull())
    return (
        per_sub.join(owners.select("subscription_id", "user_id"), "subscription_id", "inner")
        .groupBy("user_id", *extra_keys)
        .agg(F.sum("transaction_count").alias("transaction_count"), F.sum("revenue").alias("revenue"))
    )


def active_by_region(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Active subscriptions per place of the subscriber -> (active_subscriptions, city, state).
    ``users`` must hold one row per user_id."""
    per_user = (
        with_user_key(filter_active(subscriptions.select("user_code", "cancelled_on")))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    placed = per_user.join(users.select("user_id", "city", "state"), "user_id", "inner")
    return placed.groupBy("city", "state").agg(F.sum("n").alias("active_subscriptions")).select(
        "active_subscriptions", "city", "state"
    )


def price_points_by_region(subscriptions: DataFrame, users: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Distinct ladder prices of every product anyone in a place ever subscribed
    to -> (price, city, state), sorted by state and city.

    Subscribers are reduced to distinct (product, place) before the product-only
    join to the ladder fans each one out to every step.
    """
    subs = with_user_key(subscriptions.select("user_code", "product_id")).where(F.col("user_id").isNotNull())
    held = subs.select("user_id", "product_id").distinct()
    places = join_subscribers(held, users).select("product_id", "city", "state").distinct()
    priced = join_price_ladder(places, tariffs).select("price", "city", "state").distinct()
    return priced.orderBy("state", "city", "price")


def revenue_by_region(charges: DataFrame, tariffs: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Amount billed per place -> (state, city, transaction_count, revenue).

    Priced charges of every status are traced by subscription to the owner
    and summed per (state, city) of the owner; untraceable charges drop out.
    """
    priced = price_charges(charges.select("subscription_id", "product_id", "step"), tariffs)
    per_user = _charges_per_user(priced, subscriptions)
    placed = per_user.join(users.select("user_id", "city", "state"), "user_id", "inner")
    return placed.groupBy("state", "city").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"), money(F.sum("revenue")).alias("revenue")
    )


def revenue_rollup_state_product(charges: DataFrame, tariffs: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue by state and product with state subtotals and a grand total ->
    (level, state, product_id, transaction_count, revenue), level being
    'state_product', 'state' or 'total'. A NULL state is a group of its own;
    the level column tells it apart from a subtotal."""
    priced = price_charges(charges.select("subscription_id", "product_id", "step"), tariffs)
    per_user = _charges_per_user(priced, subscriptions, extra_keys=("product_id",))
    placed = per_user.join(users.select("user_id", "state"), "user_id", "inner")
    rolled = placed.rollup("state", "product_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("revenue").alias("revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_product"))
        .when(F.col("_gid") == 1, F.lit("state"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"),
        "state",
        "product_id",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        money("revenue").alias("revenue"),
    )


def approx_top_places_by_charges(charges: DataFrame, subscriptions: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` places with the most charges -> (city, state, charges).

    The summary is built in one pass of partial aggregation: charges are
    counted per subscription, per user and then per place, each stage
    combining map-side, so the counts are exact and the final ranking runs on
    one row per place.
    """
    per_sub = charges.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("n"))
    owners = with_user_key(subscriptions.select("subscription_id", "user_code")).where(F.col("user_id").isNotNull())
    per_user = per_sub.join(owners.select("subscription_id", "user_id"), "subscription_id").groupBy("user_id").agg(
        F.sum("n").alias("n")
    )
    per_place = (
        per_user.join(users.select("user_id", "city", "state"), "user_id")
        .groupBy("city", "state")
        .agg(F.sum("n").cast("bigint").alias("charges"))
    )
    return top_k(per_place, "charges", ["state", "city"], k=k, descending=True)


def normalize_user_profiles(users: DataFrame) -> DataFrame:
    """One clean profile per user -> (user_id, phone_digits, gender, age, city_key, state).
    ``users`` must hold one row per user_id."""
    age = F.col("age")
    return users.select(
        "user_id",
        digits_only("phone").alias("phone_digits"),
        gender_code("gender").alias("gender"),
        F.when((age >= 1) & (age <= 120), age).alias("age"),
        place_key("city").alias("city_key"),
        state_key("state").alias("state"),
    )


def place_name_variants(users: DataFrame) -> DataFrame:
    """City spellings grouped by their comparable key per state ->
    (city_key, state_key, variants, users). ``users`` must hold one row per user_id."""
    keyed = users.select(
        "user_id", "city", place_key("city").alias("city_key"), state_key("state").alias("state_key")
    ).where(F.col("city_key").isNotNull())
    return keyed.groupBy("city_key", "state_key").agg(
        F.count_distinct("city").alias("variants"), F.count_distinct("user_id").alias("users")
    )


def link_accounts_by_phone(users: DataFrame) -> DataFrame:
    """Accounts linked by a shared phone number -> (user_id, cluster_id, cluster_size).

    Each account has exactly one phone, so the transitive closure of "same
    digits" is simply the group of accounts with equal digits: the cluster
    id is the group's smallest user_id. Groups are aggregated (map-side
    combined, so a number shared by many accounts is not a hot task) and
    joined back; accounts without digits are clusters of one. In the join
    their own id stands for the number, which keeps them from meeting in one
    task.
    """
    accounts = users.select("user_id", digits_only("phone").alias("phone_digits")).withColumn(
        "link", F.coalesce("phone_digits", F.concat(F.lit("user "), F.col("user_id").cast("string")))
    )
    clusters = (
        accounts.where(F.col("phone_digits").isNotNull())
        .groupBy("link")
        .agg(F.min("user_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    )
    linked = accounts.join(clusters, "link", "left")
    return linked.select(
        "user_id",
        F.coalesce("cluster_id", "user_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size"),
    )


ACTIVE_BY_REGION_SQL = f"""
SELECT count(*) AS active_subscriptions, u.city, u.state
FROM subscriptions s JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')}
WHERE s.cancelled_on IS NULL
GROUP BY u.city, u.state
"""

PRICE_POINTS_BY_REGION_SQL = f"""
SELECT DISTINCT l.price, u.city, u.state
FROM subscriptions s
JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')}
JOIN {LADDER} l ON l.product_id = s.product_id
ORDER BY u.state, u.city, l.price
"""

REVENUE_BY_REGION_SQL = f"""
SELECT u.state, u.city, count(*) AS transaction_count, sum(p.price) AS revenue
FROM {PRICED} p
JOIN subscriptions s ON s.subscription_id = p.subscription_id
JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')}
GROUP BY u.state, u.city
"""

REVENUE_ROLLUP_STATE_PRODUCT_SQL = f"""
WITH t AS (
  SELECT u.state, p.product_id, p.price
  FROM {PRICED} p
  JOIN subscriptions s ON s.subscription_id = p.subscription_id
  JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')})
SELECT 'state_product' AS level, state, product_id, count(*) AS transaction_count, sum(price) AS revenue FROM t GROUP BY state, product_id
UNION ALL SELECT 'state', state, NULL, count(*), sum(price) FROM t GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, count(*), sum(price) FROM t
"""

NORMALIZE_USER_PROFILES_SQL = """
SELECT user_id,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       CASE WHEN upper(left(trim(gender), 1)) IN ('F', 'M') THEN upper(left(trim(gender), 1)) END AS gender,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       nullif(regexp_replace(trim(upper(strip_accents(city))), '\\s+', ' ', 'g'), '') AS city_key,
       upper(trim(state)) AS state
FROM (SELECT DISTINCT * FROM user_accounts)
"""

PLACE_NAME_VARIANTS_SQL = """
SELECT city_key, state_key, count(DISTINCT city) AS variants, count(DISTINCT user_id) AS users
FROM (
  SELECT user_id, city,
         nullif(regexp_replace(trim(upper(strip_accents(city))), '\\s+', ' ', 'g'), '') AS city_key,
         upper(trim(state)) AS state_key
  FROM (SELECT DISTINCT * FROM user_accounts))
WHERE city_key IS NOT NULL
GROUP BY 1, 2
"""

LINK_ACCOUNTS_BY_PHONE_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS d FROM user_accounts)
SELECT user_id,
       CASE WHEN d IS NULL THEN user_id ELSE min(user_id) OVER (PARTITION BY d) END AS cluster_id,
       CASE WHEN d IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY d) END AS cluster_size
FROM a
"""

JOIN_SUBSCRIBERS_SQL = f"""
SELECT s.subscription_id, u.user_id, u.city, u.state
FROM subscriptions s JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')}
"""

JOIN_PRICE_LADDER_SQL = f"""
SELECT s.subscription_id, s.product_id, l.step, l.price, u.city, u.state
FROM subscriptions s JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')}
JOIN {LADDER} l ON l.product_id = s.product_id
"""

SORT_REPORT_SQL = f"""
SELECT count(*) AS active_subscriptions, u.city, u.state
FROM subscriptions s JOIN {USERS} u ON u.user_id = {sql_key('s.user_code')}
WHERE s.cancelled_on IS NULL
GROUP BY u.city, u.state ORDER BY u.state, u.city
"""
