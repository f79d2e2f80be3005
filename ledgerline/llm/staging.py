"""Intermediate tables in the shared folder the session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.workspace import fresh_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet and return a reader of what was written.

    This cuts the lineage: a lost executor costs a re-read, not a re-run of
    everything before, and rows used twice are computed once.
    """
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
