"""What paid charges buy and how paid revenue moves: access periods, revenue
earned over time, month-to-month movements per user, and payment outages.

Charges are counted per day before any window, so a subscription billed every
day is never more than its calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators import clean_tariffs, dealt, money, price_charges, with_user_key
from ledgerline.plans.calendar import month_series


def paid_access(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Paid, dated charges with their price and the days of access they buy (one at least)."""
    ladder = clean_tariffs(tariffs).select(
        "product_id", "step", "price", F.greatest(F.coalesce("access_days", F.lit(1)), F.lit(1)).alias("days")
    )
    paid = charges.where((F.col("transaction_status") == 1) & F.col("transacted_on").isNotNull())
    return paid.select("subscription_id", "product_id", "step", "transacted_on").join(ladder, ["product_id", "step"])


def subscription_access_periods(charges: DataFrame, tariffs: DataFrame, lots: int | None = None) -> DataFrame:
    """Unbroken runs of days with access -> (subscription_id, product_id,
    access_from, access_until, charges). Days bought twice count once, and runs
    that touch without a free day between them are one. ``lots`` is the number of tasks for large tables."""
    bought = (
        dealt(paid_access(charges, tariffs), lots, "subscription_id", "product_id", "transacted_on")
        .groupBy("subscription_id", "product_id", F.col("transacted_on").alias("first_day"))
        .agg(F.max(F.expr("date_add(transacted_on, days - 1)")).alias("last_day"), F.count(F.lit(1)).alias("n"))
    )
    keys = ["subscription_id", "product_id"]
    return unbroken_periods(dealt(bought, lots, *keys), keys)


def unbroken_periods(bought: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of days (first_day, last_day, n), at most one per first day and ``keys``, joined where no free
    day lies between them -> (*keys, access_from, access_until, charges), the last being the sum of n."""
    order = Window.partitionBy(*keys).orderBy("first_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_day") > F.date_add(reached, 1), F.lit(True))
    return (
        bought.withColumn("opens", opens.cast("int"))
        .withColumn("period", F.sum("opens").over(order))
        .groupBy(*keys, "period")
        .agg(
            F.min("first_day").alias("access_from"),
            F.max("last_day").alias("access_until"),
            F.sum("n").cast("bigint").alias("charges"),
        )
        .drop("period")
    )


def revenue_recognition(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Revenue earned as access days pass -> (product_id, month, billed, earned, deferred).

    By the end of its k-th of n days a charge has earned k/n of its price,
    rounded down to the cent. Equal charges of a day are counted first, then
    spread over the months they reach into.
    """
    alike = (
        paid_access(charges, tariffs)
        .where(F.col("price").isNotNull())
        .groupBy("product_id", "price", "days", "transacted_on")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("cents", (F.col("price") * 100).cast("bigint"))
    )
    last = F.expr("date_add(transacted_on, days - 1)")
    months = F.sequence(month_start("transacted_on"), month_start(last), F.expr("interval 1 month"))
    spread = alike.withColumn("month", F.explode(months))

    def earned_by(day: str) -> F.Column:
        return F.expr(f"(cents * least(days, greatest(datediff({day}, transacted_on) + 1, 0))) div days")

    first = month_start("transacted_on") == F.col("month")
    totals = spread.groupBy("product_id", "month").agg(
        F.sum(F.when(first, F.col("cents") * F.col("n")).otherwise(0)).alias("billed"),
        F.sum((earned_by("last_day(month)") - earned_by("date_sub(month, 1)")) * F.col("n")).alias("earned"),
    )
    so_far = Window.partitionBy("product_id").orderBy("month")
    totals = totals.withColumn("deferred", F.sum(F.col("billed") - F.col("earned")).over(so_far))
    return totals.select(
        "product_id", "month", *(money(F.col(c).cast("decimal(20,0)") / 100).alias(c) for c in ("billed", "earned", "deferred"))
    )


def revenue_movement_by_month(
    charges: DataFrame,
    tariffs: DataFrame,
    subscriptions: DataFrame,
    first_month: dt.date = dt.date(2021, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Why paid revenue changed from month to month -> (month, opening,
    new_revenue, returning, expansion, contraction, lost, closing).

    Charges are summed per subscription and month before they meet their
    user. Each user's month is compared with the one before it in a window of
    at most one row per month.
    """
    paid = charges.where((F.col("transaction_status") == 1) & F.col("transacted_on").isNotNull())
    per_subscription = (
        price_charges(paid.select("subscription_id", "product_id", "step", "transacted_on"), tariffs)
        .groupBy("subscription_id", month_start("transacted_on").alias("month"))
        .agg(F.sum("price").alias("revenue"))
    )
    owners = with_user_key(subscriptions.select("subscription_id", "user_code")).where(F.col("user_id").isNotNull())
    users = (
        per_subscription.join(owners, "subscription_id")
        .groupBy("user_id", "month")
        .agg(money(F.sum("revenue")).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    order = Window.partitionBy("user_id").orderBy("month")
    revenue, before = F.col("revenue"), F.lag("revenue").over(order)
    following = F.add_months("month", 1)
    follows_on = F.lag("month").over(order) == F.add_months("month", -1)
    stays = F.coalesce(F.lead("month").over(order) == following, F.lit(False))
    kinds = {
        "new_revenue": F.when(before.isNull(), revenue),
        "returning": F.when(before.isNotNull() & ~follows_on, revenue),
        "expansion": F.when(follows_on & (revenue > before), revenue - before),
        "contraction": F.when(follows_on & (revenue < before), before - revenue),
        "closing": revenue,
    }
    later = {"opening": revenue, "lost": F.when(~stays, revenue)}
    moved = users.select("month", following.alias("following"), *(c.alias(name) for name, c in (kinds | later).items()))
    now = moved.groupBy("month").agg(*(F.sum(name).alias(name) for name in kinds))
    then = moved.groupBy(F.col("following").alias("month")).agg(*(F.sum(name).alias(name) for name in later))
    months = month_series(charges.sparkSession, first_month, last_month).select("month")
    columns = ["opening", "new_revenue", "returning", "expansion", "contraction", "lost", "closing"]
    return (
        months.join(now, "month", "left")
        .join(then, "month", "left")
        .select("month", *(money(F.coalesce(name, F.lit(0))).alias(name) for name in columns))
    )


def payment_outage_days(
    charges: DataFrame, window_days: int = 28, threshold: float = 3.3, min_declined: int = 5
) -> DataFrame:
    """Days on which a method declined clearly more than in the weeks before ->
    (method_id, day, attempts, declined, expected_declined, is_outage).

    The usual rate covers the ``window_days`` days before; a day is an outage
    when its declines exceed the expected ones by ``threshold`` standard
    deviations and reach ``min_declined``.
    """
    days = (
        charges.where(F.col("transacted_on").isNotNull())
        .groupBy("method_id", F.col("transacted_on").alias("day"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("transaction_status") == 0).alias("declined"))
    )
    before = (
        Window.partitionBy("method_id")
        .orderBy(F.datediff("day", F.lit("1970-01-01")))
        .rangeBetween(-window_days, -1)
    )
    usual = F.sum("declined").over(before) / F.sum("attempts").over(before)
    attempts, rate = F.col("attempts"), F.col("usual")
    beyond = F.col("declined") - attempts * rate > threshold * F.sqrt(attempts * rate * (1 - rate))
    return days.withColumn("usual", usual).select(
        "method_id",
        "day",
        "attempts",
        "declined",
        (attempts * rate).alias("expected_declined"),
        F.coalesce((F.col("declined") >= min_declined) & beyond, F.lit(False)).alias("is_outage"),
    )
