"""Batch jobs that write to the lake: exports, partitioned charge tables,
incremental loads, the change-feed merge and the tariff price fix.

Each job writes its output first and answers from what was written, so the
answer reflects the stored data and the lineage is cut at the write.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import wall_clock

from ledgerline.operators.pricing import clean_tariffs
from ledgerline.plans.changes import as_merge_target, merge_subscription_updates, unknown_subscription_updates
from ledgerline.plans.quality import bad_part, good_part, validate_extract_records
from ledgerline.plans.revenue import revenue_by_product
from ledgerline.sources.lake import csv_options, read_csv_text, sink_csv, write_charges_by_month
from ledgerline.workspace import file_system

TARIFF_SCHEMA = "product_id int, step int, step_label string, price decimal(12,2), access_days int"


def export_revenue_csv(spark: SparkSession, charges: DataFrame, tariffs: DataFrame, path: str) -> DataFrame:
    """Writes revenue per product to ``path`` as ';' text with the header
    product_id;revenue and dot decimals, replacing earlier output; returns the
    written text read back -> (product_id, revenue) as strings."""
    revenue = revenue_by_product(charges, tariffs).select(
        F.col("product_id").cast("string").alias("product_id"), F.col("revenue").cast("string").alias("revenue")
    )
    sink_csv(revenue.coalesce(1), path)
    return read_csv_text(spark, path, ["product_id", "revenue"])


def clean_tariff_prices_job(spark: SparkSession, tariffs: DataFrame, path: str) -> DataFrame:
    """The tariff price fix: writes the ladder with exact dot-decimal prices as
    ';' text with a header (replacing earlier output), then reads it back with
    the fixed tariff schema -> (product_id, step, step_label, price, access_days)."""
    cleaned = clean_tariffs(tariffs).select("product_id", "step", "step_label", "price", "access_days")
    (
        cleaned.coalesce(1)
        .write.mode("overwrite")
        .options(**csv_options(";"))
        .csv(path)
    )
    return spark.read.schema(TARIFF_SCHEMA).options(**csv_options(";")).csv(path)


def write_transactions_partitioned(spark: SparkSession, charges: DataFrame, path: str) -> DataFrame:
    """Writes de-duplicated charges partitioned by business month and returns
    the rows per written month partition -> (month, rows)."""
    write_charges_by_month(charges, path)
    written = spark.read.option("basePath", path).parquet(path)
    return written.groupBy(F.col("month").cast("date").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


# --- incremental loads -------------------------------------------------------

# High-water marks are stored as empty marker files named after the cut. A
# run's partition folder is named after the mark it started from.
FIRST_RUN = "start"
MARK_FORMAT = "%Y%m%dT%H%M%S%f"


def stored_marks(spark: SparkSession, state_path: str) -> list[dt.datetime]:
    """The cuts of all finished runs, in order."""
    fs, folder = file_system(spark, state_path)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(dt.datetime.strptime(name, MARK_FORMAT) for name in names if re.fullmatch(r"[0-9]{8}T[0-9]{12}", name))


def high_water_mark(spark: SparkSession, state_path: str):
    """The cut of the last finished run, or None before the first run."""
    return max(stored_marks(spark, state_path), default=None)


def read_increments(spark: SparkSession, lake_path: str, state_path: str) -> DataFrame | None:
    """What finished runs loaded; None before the first one.

    A run's partition is named after the mark it started from, so it counts
    once a later mark is stored. A run that stopped before that stays unseen.
    """
    marks = stored_marks(spark, state_path)
    if not marks:
        return None
    starts = [FIRST_RUN, *(mark.strftime(MARK_FORMAT) for mark in marks[:-1])]
    return spark.read.parquet(*(f"{lake_path.rstrip('/')}/load_after={start}" for start in starts))


def append_increment(source: DataFrame, lake_path: str, mark, cut) -> None:
    """Writes the rows with ``mark < recorded_at <= cut`` (copies once) as the
    run's own partition (``load_after=<mark>``) of the lake table. A run that
    stopped before it stored its mark is repeated from the same mark, so it
    replaces its own partition even if the later run has a later cut, and no
    row is loaded twice."""
    rows = source.where(F.col("recorded_at") <= wall_clock(cut))
    if mark is not None:
        rows = rows.where(F.col("recorded_at") > wall_clock(mark))
    start = FIRST_RUN if mark is None else mark.strftime(MARK_FORMAT)
    target = f"{lake_path.rstrip('/')}/load_after={start}"
    rows.dropDuplicates(["transaction_id"]).write.mode("overwrite").parquet(target)


def commit_mark(spark: SparkSession, state_path: str, cut) -> None:
    """Records ``cut`` as the high-water mark; called only after the run's data
    is committed. The mark is an empty marker file, created in one step."""
    fs, marker = file_system(spark, f"{state_path.rstrip('/')}/{cut.strftime(MARK_FORMAT)}")
    fs.create(marker, True).close()


def run_increment(spark: SparkSession, source: DataFrame, lake_path: str, state_path: str, cut, mark=None):
    """One incremental run up to ``cut``: append what arrived after the mark,
    then store ``cut`` as the new mark. ``mark`` is the stored mark when the
    caller already knows it; otherwise it is read. Returns the mark after
    the run."""
    if mark is None:
        mark = high_water_mark(spark, state_path)
    if mark is not None and mark >= cut:
        return mark
    append_increment(source, lake_path, mark, cut)
    commit_mark(spark, state_path, cut)
    return cut


def month_end_cuts(source: DataFrame) -> list[dt.datetime]:
    """Default cuts: the last instant of each calendar month of recorded_at.
    One value per month, so the list is bounded by the calendar."""
    months = source.select(F.trunc(F.to_date("recorded_at"), "month").alias("m")).distinct().collect()
    ends = []
    for (m,) in months:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        ends.append(dt.datetime.combine(nxt, dt.time()) - dt.timedelta(microseconds=1))
    return sorted(ends)


def incremental_transaction_load(spark: SparkSession, source: DataFrame, lake_path: str, state_path: str, cuts=None) -> DataFrame:
    """Loads ``source`` into the lake in runs with rising cuts and returns, per
    transaction_id, its recorded_at and how many rows of it the lake holds ->
    (transaction_id, recorded_at, loads)."""
    # The stored mark is read once; after that each run knows the mark it committed.
    mark = high_water_mark(spark, state_path)
    for cut in cuts if cuts is not None else month_end_cuts(source):
        mark = run_increment(spark, source, lake_path, state_path, cut, mark)
    lake = read_increments(spark, lake_path, state_path)
    if lake is None:
        lake = source.limit(0)
    return lake.groupBy("transaction_id").agg(F.min("recorded_at").alias("recorded_at"), F.count(F.lit(1)).alias("loads"))


# --- validation ---------------------------------------------------------------

def validate_extracts(spark: SparkSession, extract_lines: DataFrame, quarantine_path: str, validated_path: str) -> DataFrame:
    """Splits raw extract records: bad ones go to ``quarantine_path``, good
    ones to ``validated_path``, partitioned by source folder. Both replace
    earlier output. Returns the quarantine table as written."""
    # Both outputs read the records from disk, so that each record is checked once.
    validated = validate_extract_records(extract_lines).persist(StorageLevel.DISK_ONLY)
    try:
        good_part(validated).write.mode("overwrite").partitionBy("folder").parquet(validated_path)
        bad_part(validated).write.mode("overwrite").parquet(quarantine_path)
    finally:
        validated.unpersist()
    return spark.read.parquet(quarantine_path)


# --- change-feed merge -----------------------------------------------------

def merge_updates_into_lake(
    spark: SparkSession, subscriptions_path: str, updates: DataFrame, target_path: str, rejects_path: str
) -> DataFrame:
    """Merges the change feed into the subscription lake table at
    ``subscriptions_path`` and writes the result to ``target_path``; updates
    for unknown subscriptions go to ``rejects_path``. Returns the merged
    table as written."""
    current = spark.read.parquet(subscriptions_path)
    if "last_update_id" not in current.columns:
        current = as_merge_target(current)
    unknown_subscription_updates(updates, current).write.mode("overwrite").parquet(rejects_path)
    merge_subscription_updates(current, updates).write.mode("errorifexists").parquet(target_path)
    return spark.read.parquet(target_path)
