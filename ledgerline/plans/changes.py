"""The subscription change feed: merging it, versioning it, reading it as of
an instant.

An update's order is (changed_at, update_id): the latest one per subscription
wins whatever order updates arrive in, so merging is idempotent and
order-independent. "Latest" is computed with ``max_by`` over that pair, an
aggregate that combines map-side, so a subscription with a large share of the
feed is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import wall_clock
from ledgerline.operators import spread_join
from ledgerline.plans.plain_sql import UPDATES

UPDATE_VALUES = ("subscription_status", "product_id", "cancelled_on", "next_billing_on")
SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "user_code",
    "product_id",
    "subscribed_on",
    "cancelled_on",
    "next_billing_on",
    "subscription_status",
)


def latest_updates(updates: DataFrame, columns=UPDATE_VALUES) -> DataFrame:
    """The latest update per subscription_id by (changed_at, update_id) ->
    (subscription_id, update_id, changed_at, *columns)."""
    order = F.struct("changed_at", "update_id")
    latest = updates.groupBy("subscription_id").agg(
        F.max_by(F.struct("update_id", "changed_at", *columns), order).alias("u")
    )
    return latest.select("subscription_id", "u.*")


def merge_subscription_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the change feed into a subscription table.

    ``current`` holds the subscription columns plus ``last_update_id`` and
    ``last_changed_at`` (NULL for rows never updated). Each subscription takes
    the values of the latest update among those already applied and the new
    ones, NULLs included. Updates for unknown subscriptions create no row.
    Re-applying the same updates, or applying them in another order, gives the
    same table.
    """
    fresh = latest_updates(updates)
    fresh = fresh.select("subscription_id", *[F.col(c).alias(f"_new_{c}") for c in fresh.columns if c != "subscription_id"])
    joined = current.join(fresh, "subscription_id", "left")
    new_id, new_at = F.col("_new_update_id"), F.col("_new_changed_at")
    newer = new_id.isNotNull() & (
        F.col("last_update_id").isNull()
        | (F.struct(new_at, new_id) > F.struct(F.col("last_changed_at"), F.col("last_update_id")))
    )
    out = [F.col("subscription_id"), F.col("user_code"), F.col("subscribed_on")]
    for c in UPDATE_VALUES:
        out.append(F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
    out.append(F.when(newer, new_id).otherwise(F.col("last_update_id")).alias("last_update_id"))
    out.append(F.when(newer, new_at).otherwise(F.col("last_changed_at")).alias("last_changed_at"))
    return joined.select(*out).select(*SUBSCRIPTION_COLUMNS, "last_update_id", "last_changed_at")


def as_merge_target(subscriptions: DataFrame) -> DataFrame:
    """A subscription snapshot in the merge table's shape (no update applied yet)."""
    return subscriptions.select(
        *SUBSCRIPTION_COLUMNS,
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
    )


def unknown_subscription_updates(updates: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Updates whose subscription_id is not in the subscription table (rejects).

    Each id is looked up once, however many updates name it; a missing id is unknown."""
    unknown = updates.select("subscription_id").distinct().join(
        subscriptions.select("subscription_id"), "subscription_id", "left_anti"
    )
    same_id = F.col("u.subscription_id").eqNullSafe(F.col("unknown.subscription_id"))
    return updates.alias("u").join(unknown.alias("unknown"), same_id, "left_semi")


def apply_subscription_updates(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """The subscription table after the change feed ->
    (subscription_id, user_code, product_id, subscribed_on, cancelled_on,
    next_billing_on, subscription_status, last_update_id)."""
    merged = merge_subscription_updates(as_merge_target(subscriptions), updates)
    return merged.select(
        "subscription_id",
        "user_code",
        "product_id",
        "subscribed_on",
        "cancelled_on",
        "next_billing_on",
        "subscription_status",
        "last_update_id",
    )


def subscription_history_scd2(updates: DataFrame) -> DataFrame:
    """A versioned history of each subscription ->
    (subscription_id, version, update_id, event_type, subscription_status,
    product_id, cancelled_on, next_billing_on, valid_from, valid_to, is_current).

    Versions are numbered in (changed_at, update_id) order; each is valid from
    its changed_at to the next version's changed_at, and the last one is
    current with an open end.

    A subscription with a large share of the feed must not be numbered by a
    single task. Its history is cut into chunks by the calendar month of
    changed_at (a value of the data, so every task sees the same chunks);
    versions are numbered within each (subscription, month) chunk, and a small
    table of per-chunk counts and first timestamps gives each chunk its offset
    and the start of the next chunk, which closes its last version.
    """
    chunked = updates.withColumn("chunk", F.date_trunc("month", "changed_at"))
    within = Window.partitionBy("subscription_id", "chunk").orderBy("changed_at", "update_id")
    local = chunked.select(
        "*",
        F.row_number().over(within).alias("_local_version"),
        F.lead("changed_at").over(within).alias("_local_next"),
    )
    per_chunk = chunked.groupBy("subscription_id", "chunk").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("changed_at").alias("_first")
    )
    along = Window.partitionBy("subscription_id").orderBy("chunk")
    offsets = per_chunk.select(
        "subscription_id",
        "chunk",
        F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(along).alias("_next_chunk_first"),
    )
    joined = local.join(offsets, ["subscription_id", "chunk"], "inner")
    valid_to = F.coalesce("_local_next", "_next_chunk_first")
    return joined.select(
        "subscription_id",
        (F.col("_local_version") + F.col("_offset")).cast("int").alias("version"),
        "update_id",
        "event_type",
        "subscription_status",
        "product_id",
        "cancelled_on",
        "next_billing_on",
        F.col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


HISTORY_UPDATE_COLUMNS = (
    "update_id",
    "subscription_id",
    "event_type",
    "subscription_status",
    "product_id",
    "cancelled_on",
    "next_billing_on",
    "changed_at",
)


def extend_history(history: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Adds newly arrived updates to a history built by
    ``subscription_history_scd2``.

    Only subscriptions named by the new updates are rebuilt: their stored
    versions are turned back into updates, joined with the new ones (an
    update already in the history counts once), and renumbered, which closes
    the previous current version and reopens nothing else. All other
    subscriptions keep their rows untouched.
    """
    touched = new_updates.select("subscription_id").distinct()
    kept = spread_join(history, touched, ["subscription_id"], "update_id", "left_anti")
    previous = spread_join(history, touched, ["subscription_id"], "update_id", "left_semi").select(
        "update_id",
        "subscription_id",
        "event_type",
        "subscription_status",
        "product_id",
        "cancelled_on",
        "next_billing_on",
        F.col("valid_from").alias("changed_at"),
    )
    arrived = new_updates.select(*HISTORY_UPDATE_COLUMNS)
    merged = previous.unionByName(arrived).dropDuplicates(["update_id"])
    return kept.unionByName(subscription_history_scd2(merged))


def subscription_state_as_of(updates: DataFrame, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Each subscription's state by its latest update at or before ``as_of``
    (by event time, whenever it arrived) ->
    (subscription_id, update_id, event_type, subscription_status, product_id, changed_at)."""
    seen = updates.where(F.col("changed_at") <= wall_clock(as_of))
    return latest_updates(seen, ("event_type", "subscription_status", "product_id")).select(
        "subscription_id", "update_id", "event_type", "subscription_status", "product_id", "changed_at"
    )


APPLY_SUBSCRIPTION_UPDATES_SQL = f"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, update_id DESC) AS r
    FROM {UPDATES}) WHERE r = 1)
SELECT s.subscription_id, s.user_code,
       CASE WHEN l.update_id IS NULL THEN s.product_id ELSE l.product_id END AS product_id,
       s.subscribed_on,
       CASE WHEN l.update_id IS NULL THEN s.cancelled_on ELSE l.cancelled_on END AS cancelled_on,
       CASE WHEN l.update_id IS NULL THEN s.next_billing_on ELSE l.next_billing_on END AS next_billing_on,
       CASE WHEN l.update_id IS NULL THEN s.subscription_status ELSE l.subscription_status END AS subscription_status,
       l.update_id AS last_update_id
FROM subscriptions s LEFT JOIN l ON l.subscription_id = s.subscription_id
"""

SUBSCRIPTION_HISTORY_SCD2_SQL = f"""
SELECT subscription_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       update_id, event_type, subscription_status, product_id, cancelled_on, next_billing_on,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       lead(changed_at) OVER w IS NULL AS is_current
FROM {UPDATES}
WINDOW w AS (PARTITION BY subscription_id ORDER BY changed_at, update_id)
"""

SUBSCRIPTION_STATE_AS_OF_SQL = f"""
SELECT subscription_id, update_id, event_type, subscription_status, product_id, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, update_id DESC) AS r
  FROM {UPDATES} WHERE changed_at <= TIMESTAMP '2024-07-01 00:00:00') WHERE r = 1
"""
