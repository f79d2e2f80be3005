"""Calendar helpers: month series generated by Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_series(spark: SparkSession, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row per month (its first day) from ``first_month`` to ``last_month``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def month_end(month) -> F.Column:
    """Last day of the month that starts on ``month``."""
    return F.last_day(month)


def not_before(month, first) -> F.Column:
    """``month`` moved up to ``first`` when earlier; NULL stays NULL (unlike
    ``greatest``, which would skip it)."""
    return F.when(month.isNotNull(), F.greatest(month, first))
