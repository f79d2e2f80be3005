"""Month-end close: paid revenue posted to a ledger whose closed months never change.

A charge belongs to the month of its date while that month is open. Once it is
closed, the charge is posted to the earliest month still open on arrival. So
each charge's posting month follows from its own row, and nothing that arrives
later can fall into a closed month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators import money, price_charges
from ledgerline.plans.plain_sql import PRICED
from ledgerline.tables import distinct_charges
from ledgerline.workspace import file_system

CLOSE_DAY = 5
ENTRY = "transaction_id bigint, charge_month date, price decimal(12,2), posting_month date"


def posting_month(close_day: int = CLOSE_DAY) -> Column:
    """The month a charge is posted to, from ``transacted_on`` and ``recorded_at``.

    A month closes at the end of day ``close_day`` of the next one. Charges
    without a date are posted to the month they arrive in.
    """
    if not 1 <= close_day <= 28:
        raise ValueError("close_day must be a day that every month has, 1 to 28")
    arrived, charged = month_start(F.to_date("recorded_at")), month_start("transacted_on")
    earliest_open = F.when(F.dayofmonth("recorded_at") <= close_day, F.add_months(arrived, -1)).otherwise(arrived)
    return F.when(charged.isNull(), arrived).otherwise(F.greatest(charged, earliest_open))


def _month_folder(ledger: str, month: dt.date) -> str:
    return f"{ledger.rstrip('/')}/posting_month={month}"


def posted_months(spark: SparkSession, ledger: str) -> list[dt.date]:
    """Months whose posting is complete; one that a stopped run left half written is not."""
    fs, folder = file_system(spark, ledger)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    months = [dt.date.fromisoformat(name.partition("=")[2]) for name in names if name.startswith("posting_month=")]
    done = (m for m in months if fs.exists(file_system(spark, f"{_month_folder(ledger, m)}/_SUCCESS")[1]))
    return sorted(done)


def close_months(
    spark: SparkSession,
    transactions: DataFrame,
    tariffs: DataFrame,
    ledger: str,
    as_of: dt.date | None = None,
    close_day: int = CLOSE_DAY,
) -> list[dt.date]:
    """Posts the months that were closed when ``as_of`` began and are not in the ledger yet; returns them.

    Run it once a month; a run that was skipped is made up for by the next,
    and a repeated run finds nothing to post. Without ``as_of`` every month is
    posted that has charges. ``transactions`` may hold redelivered copies.
    """
    paid = transactions.where("transaction_status = 1").withColumn("posting_month", posting_month(close_day))
    # One row per month of the calendar.
    found = [row.posting_month for row in paid.select("posting_month").distinct().collect()]
    done = set(posted_months(spark, ledger))
    closes = {month: (month + dt.timedelta(days=31)).replace(day=1) + dt.timedelta(days=close_day) for month in found}
    due = sorted(month for month in found if month not in done and (as_of is None or closes[month] <= as_of))
    for month in due:
        entries = price_charges(distinct_charges(paid.where(F.col("posting_month") == F.lit(month))), tariffs)
        entries.select("transaction_id", month_start("transacted_on").alias("charge_month"), "price").write.mode(
            "overwrite"
        ).parquet(_month_folder(ledger, month))
    return due


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All posted charges -> (transaction_id, charge_month, price, posting_month)."""
    folders = [_month_folder(ledger, month) for month in posted_months(spark, ledger)]
    if not folders:
        return spark.createDataFrame([], ENTRY)
    return spark.read.schema(ENTRY).option("basePath", ledger).parquet(*folders)


def ledger_report(entries: DataFrame) -> DataFrame:
    """Posted revenue -> (posting_month, charge_month, charges, revenue)."""
    return entries.groupBy("posting_month", "charge_month").agg(
        F.count("*").alias("charges"), money(F.sum("price")).alias("revenue")
    )


LEDGER_REPORT_SQL = f"""
WITH p AS (
  SELECT price, date_trunc('month', transacted_on) AS charge_month, date_trunc('month', recorded_at) AS arrived,
         recorded_at
  FROM {PRICED} WHERE transaction_status = 1)
SELECT CAST(CASE WHEN charge_month IS NULL THEN arrived
                 WHEN recorded_at < charge_month + INTERVAL 1 MONTH + INTERVAL 5 DAY THEN charge_month
                 WHEN recorded_at < arrived + INTERVAL 5 DAY THEN arrived - INTERVAL 1 MONTH
                 ELSE arrived END AS DATE) AS posting_month,
       CAST(charge_month AS DATE) AS charge_month, count(*) AS charges, sum(price) AS revenue
FROM p GROUP BY 1, 2
"""
