"""The subscription change feed as a stream: current status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import status_key
from ledgerline.streaming.versions import COMPACT_EVERY, changed_rows_writer, read_current


def current_status_stream(
    updates: DataFrame, state_path: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keeps each subscription's current status as streaming state.

    The current update is the latest by (changed_at, update_id), an
    order-independent maximum: a late event older than the current one
    changes nothing and a repeated event is a no-op. Each batch writes the
    subscriptions whose current update changed.
    """
    current = updates.groupBy("subscription_id").agg(
        F.max_by(
            F.struct(status_key("subscription_status").alias("status_key"), F.col("changed_at"), F.col("update_id")),
            F.struct("changed_at", "update_id"),
        ).alias("current")
    ).select("subscription_id", F.col("current.status_key").alias("status_key"))
    return (
        current.writeStream.outputMode("update")
        .foreachBatch(changed_rows_writer(state_path, ["subscription_id"], compact_every))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def status_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Subscriptions per current status from the state written by
    ``current_status_stream`` -> (status_key, subscriptions)."""
    current = read_current(spark, state_path, ["subscription_id"])
    return current.groupBy("status_key").agg(F.count(F.lit(1)).alias("subscriptions"))
