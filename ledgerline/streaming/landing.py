"""Landing extract files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.extracts import text_schema, type_extract


def land_files_stream(
    spark: SparkSession,
    landing_glob: str,
    folder: str,
    lake_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Appends every record of the extract files matching ``landing_glob`` to
    the lake table at ``lake_path``, typed with ``folder``'s layout and tagged
    with its ``source_path``.

    The file source remembers which files it has read and the Parquet sink
    commits each batch once (both in ``checkpoint`` and the sink's log), so
    after a stop and restart every file is landed exactly once.

    With ``available_now`` the query lands the files that are there and ends.
    It lists the folder once for that; a query that keeps running lists it again
    and again, which is slow once many files have arrived.
    """
    text = (
        spark.readStream.schema(text_schema(folder))
        .options(sep=";", header=True, quote="", encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .options(**({} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}))
        .csv(landing_glob)
        .withColumn("source_path", F.col("_metadata.file_path"))
    )
    return (
        type_extract(text, folder)
        .writeStream.outputMode("append")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "0 seconds"}))
        .format("parquet")
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def landed_per_file(spark: SparkSession, lake_path: str) -> DataFrame:
    """Rows landed per source file -> (source_path, landed)."""
    return spark.read.parquet(lake_path).groupBy("source_path").agg(F.count(F.lit(1)).alias("landed"))
