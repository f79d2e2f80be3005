"""Revenue forecast per product from the monthly revenue history.

Each product's monthly revenue is fitted with a least-squares line over the
month index using Spark's ``regr_slope`` / ``regr_intercept`` aggregates (one
partial aggregate per product, so the fit never leaves the executors), and
the line is extended ``horizon`` months past the last month of history. The
same fit made without the last ``horizon`` months and compared with what
actually happened gives the holdout error reported beside the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.revenue import revenue_by_month


def _fit(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("product_id").agg(
        F.regr_slope("revenue", "m").alias("slope"),
        F.regr_intercept("revenue", "m").alias("intercept"),
        F.max("m").alias("last_m"),
        F.avg("revenue").alias("mean_revenue"),
    )


def _line(fit: DataFrame, m) -> F.Column:
    # A product with a single month has no slope: it continues at its mean.
    trend = F.coalesce(F.col("intercept") + F.col("slope") * m, F.col("mean_revenue"))
    return F.greatest(trend, F.lit(0.0))


def revenue_forecast(charges: DataFrame, tariffs: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast revenue per product for the ``horizon`` months after its last
    month of history -> (product_id, month, forecast_revenue, trend_per_month,
    holdout_mae). ``holdout_mae`` is the mean absolute error of the same
    method fitted without the last ``horizon`` months; NULL when the history
    is too short to hold any out."""
    history = revenue_by_month(charges, tariffs).where(F.col("product_id").isNotNull() & F.col("month").isNotNull())
    return _forecast(history, horizon)


def _forecast(history: DataFrame, horizon: int) -> DataFrame:
    # Month index relative to a fixed epoch month, so no global minimum is needed.
    m = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int")
    monthly = history.select("product_id", "month", m.alias("m"), F.col("revenue").cast("double").alias("revenue"))
    fit = _fit(monthly)
    future = fit.select(
        "product_id",
        "slope",
        "intercept",
        "mean_revenue",
        F.explode(F.sequence(F.col("last_m") + 1, F.col("last_m") + horizon)).alias("m"),
    )
    forecast = future.select(
        "product_id",
        F.add_months(F.lit("2000-01-01").cast("date"), F.col("m")).alias("month"),
        _line(future, F.col("m")).alias("forecast_revenue"),
        F.col("slope").alias("trend_per_month"),
    )
    cutoff = fit.select("product_id", (F.col("last_m") - horizon).alias("cut"))
    train = monthly.join(cutoff, "product_id").where(F.col("m") <= F.col("cut")).drop("cut")
    held = monthly.join(cutoff, "product_id").where(F.col("m") > F.col("cut")).drop("cut")
    refit = _fit(train)
    errors = (
        held.join(refit, "product_id", "inner")
        .select("product_id", F.abs(_line(refit, F.col("m")) - F.col("revenue")).alias("err"))
        .groupBy("product_id")
        .agg(F.avg("err").alias("holdout_mae"))
    )
    return forecast.join(errors, "product_id", "left")
