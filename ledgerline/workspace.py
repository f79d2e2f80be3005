"""Scratch and output folders for jobs.

Jobs that write (lake tables, exports, stream checkpoints) put their output
under the shared folder the cluster names in ``spark.checkpoint.dir``, each
call in a fresh sub-folder. A session that runs on this machine alone may leave
it unset and gets a temporary folder; on a cluster the setting is required,
since executors would each write to a disk of their own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new temporary one if a single-machine session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


#: Bytes of a table's files whose rows one task should hold at most.
LOT_BYTES = 8 * 1024 * 1024


def lots_of(spark: SparkSession, path: str) -> int | None:
    """How many tasks the rows stored under ``path`` should be dealt to, so that what a task has to hold doesn't
    grow with the table; None while the cluster's cores alone make the shares small enough."""
    fs, folder = file_system(spark, path)
    stored = fs.getContentSummary(folder).getLength() if fs.exists(folder) else 0
    lots = -(-stored // LOT_BYTES)
    return lots if lots > spark.sparkContext.defaultParallelism else None


def _versions(spark: SparkSession, folder: str) -> tuple[list[str], int]:
    """Paths of the complete versions, oldest first, and the highest number in use."""
    fs, root = file_system(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    numbers = sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6}", name))
    paths = [f"{folder.rstrip('/')}/v{number:06d}" for number in numbers]
    complete = [path for path in paths if fs.exists(file_system(spark, f"{path}/_SUCCESS")[1])]
    return complete, numbers[-1] if numbers else 0


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all finished versions of a table kept as numbered folders, oldest first."""
    return _versions(spark, folder)[0]


def table_versions(spark: SparkSession, folder: str) -> tuple[str | None, str]:
    """(path of the newest complete version, path for the next one) of a table
    kept as numbered folders; a version that was never finished is skipped."""
    complete, last = _versions(spark, folder)
    return (complete[-1] if complete else None), f"{folder.rstrip('/')}/v{last + 1:06d}"
