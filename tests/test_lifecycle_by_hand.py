"""Lifecycle reports on seven made-up subscriptions, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import spread_join
from ledgerline.plans import lifecycle, revenue

D = dt.date
JAN, FEB, MAR = (D(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def subscriptions(spark):
    rows = [
        (1, "1", 1, D(2024, 1, 1), None),
        (2, "1", 1, D(2023, 12, 15), D(2024, 2, 1)),  # still active at the start of February
        (3, "2", 2, D(2024, 1, 10), D(2024, 1, 20)),  # never active at the start or end of a month
        (4, "2", 1, D(2024, 2, 15), None),
        (5, "3", 1, D(2024, 1, 5), D(2024, 1, 2)),  # cancelled before it started
        (6, " 003", 2, D(2024, 3, 31), None),
        (7, "3", 9, D(2024, 2, 29), D(2024, 3, 31)),  # a product without a price
    ]
    return spark.createDataFrame(
        rows, "subscription_id long, user_code string, product_id int, subscribed_on date, cancelled_on date"
    )


def test_monthly_churn_rate(subscriptions):
    found = sorted(tuple(row) for row in lifecycle.monthly_churn_rate(subscriptions, JAN, MAR).collect())
    assert found == [(JAN, 1, 3, 0, 0.0), (FEB, 2, 2, 1, 0.5), (MAR, 3, 1, 1, pytest.approx(1 / 3))]


def test_monthly_recurring_revenue(spark, subscriptions):
    tariffs = spark.createDataFrame(
        [(1, 1, "plan", "10,00", 30), (1, 2, "week", "4,00", 7), (2, 1, "fortnight", "7,0", 14)],
        "product_id int, step int, step_label string, price string, access_days int",
    )
    found = sorted(tuple(row) for row in revenue.monthly_recurring_revenue(subscriptions, tariffs, JAN, MAR).collect())
    assert found == [(JAN, 2, 20.0), (FEB, 2, 20.0), (MAR, 3, 35.0)]


def test_cohort_retention(subscriptions):
    rows = lifecycle.subscription_cohort_retention(subscriptions, max_months=2, through=D(2024, 3, 31)).collect()
    assert {(row.cohort_month, row.months_since): (row.cohort_size, row.retained) for row in rows} == {
        (D(2023, 12, 1), 0): (1, 1), (D(2023, 12, 1), 1): (1, 1), (D(2023, 12, 1), 2): (1, 0),
        (JAN, 0): (3, 1), (JAN, 1): (3, 1), (JAN, 2): (3, 1),
        (FEB, 0): (2, 2), (FEB, 1): (2, 1),
        (MAR, 0): (1, 1),
    }


def test_returning_subscribers(subscriptions):
    # User 3 starts again on the very day of the cancellation, which is not after it.
    assert [tuple(row) for row in lifecycle.returning_subscribers(subscriptions).collect()] == [
        (2, D(2024, 1, 20), D(2024, 2, 15), 26)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_a_plain_join(spark, how):
    rows = spark.range(500).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 = 1 THEN NULL ELSE id END AS owner")
    owners = spark.range(0, 400, 7).selectExpr("id AS owner", "id * 2 AS place")
    spread = spread_join(rows, owners, ["owner"], "id", how)
    plain = rows.join(owners, ["owner"], how)
    assert spread.columns == plain.columns
    assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
    join = next(line for line in spread._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "owner#" in join and "_slice#" in join


def test_spread_join_never_sends_the_repeated_lookup_whole(spark):
    spread = spread_join(spark.range(500), spark.range(400), ["id"], "id", "left")
    assert "Broadcast" not in spread._jdf.queryExecution().executedPlan().toString()


def test_spread_join_refuses_joins_that_repeat_lookup_rows(spark):
    with pytest.raises(ValueError):
        spread_join(spark.range(3), spark.range(3), ["id"], "id", "full")
