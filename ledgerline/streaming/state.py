"""Where streams keep what they remember between batches."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting the remembered rows would look up each row once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a stream that keeps its state on the executors' disks, so that memory doesn't grow with the number
    of keys ever seen.

    What the session sets itself is left alone, and a stream that is restarted goes on with the kind of store
    its checkpoint was written with. A stream copies the settings when it starts, so the session's are restored at once.
    """
    ours = {name: value for name, value in STATE_ON_DISK.items() if spark.conf.get(name, None) is None}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name in ours:
            spark.conf.unset(name)
