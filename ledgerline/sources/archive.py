"""Archive of raw extract files, kept byte for byte as delivered."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from ledgerline.workspace import file_system

CHUNK_BYTES = 1 << 20
ARCHIVED = "file_name string, bytes bigint, sha256 string"


def _chunks(path: str) -> Iterator[bytes]:
    files, place = FileSystem.from_uri(path)
    with files.open_input_stream(place, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``*.csv`` files lying directly in a folder."""
    fs, path = file_system(spark, folder)
    found = fs.listStatus(path) if fs.exists(path) else []
    return sorted(s.getPath().getName() for s in found if s.isFile() and s.getPath().getName().endswith(".csv"))


def archive_folder(spark: SparkSession, root: str, folder: str, archive_root: str) -> int:
    """Copies the ``*.csv`` files of ``root``/``folder`` to the same place under ``archive_root``.

    Subfolders are not part of the run. If any target exists, nothing is
    copied and a FileExistsError is raised. A file appears under its name once
    it is complete; a task that is repeated writes the same bytes again. Both
    roots are absolute paths or URIs that the executors can open. Returns the
    number of files.
    """
    source, target = (f"{base.rstrip('/')}/{folder}".rstrip("/") for base in (root, archive_root))
    names = _listed(spark, source)
    if taken := sorted(set(names) & set(_listed(spark, target))):
        raise FileExistsError(f"already in {target}: {', '.join(taken[:5])}")

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for batch in batches for name in batch.name):
            files, place = FileSystem.from_uri(f"{target}/{name}")
            parent = place.rpartition("/")[0]
            files.create_dir(parent, recursive=True)
            partial = f"{parent}/_partial-{uuid.uuid4().hex}"
            with files.open_output_stream(partial, compression=None) as out:
                for chunk in _chunks(f"{source}/{name}"):
                    out.write(chunk)
            files.move(partial, place)
            yield pd.DataFrame({"name": [name]})

    if not names:
        return 0
    tasks = min(len(names), 4 * spark.sparkContext.defaultParallelism)
    files = spark.createDataFrame([(name,) for name in names], "name string").repartition(tasks)
    return files.mapInPandas(copy, "name string").count()


def archived_files(spark: SparkSession, archive_root: str) -> DataFrame:
    """Every archived file as it is now -> (file_name, bytes, sha256); file_name is relative to the root."""
    # Spark's own file sources pass over empty files, which are archived like any other.
    files, place = FileSystem.from_uri(archive_root)
    found = files.get_file_info(FileSelector(place, allow_not_found=True, recursive=True))
    names = [(info.path[len(place.rstrip("/")) + 1 :],) for info in found if info.is_file and info.extension == "csv"]
    tasks = max(1, min(len(names), 4 * spark.sparkContext.defaultParallelism))
    listed = spark.createDataFrame(names, "file_name string").repartition(tasks)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for batch in batches for name in batch.file_name):
            size, digest = 0, sha256()
            for chunk in _chunks(f"{archive_root.rstrip('/')}/{name}"):
                size += len(chunk)
                digest.update(chunk)
            yield pd.DataFrame({"file_name": [name], "bytes": [size], "sha256": [digest.hexdigest()]})

    return listed.mapInPandas(describe, ARCHIVED)
