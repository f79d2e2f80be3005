"""Retries after declined charges, and refund proposals, against plain counting on made-up charges."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.profile import column_profile_report
from ledgerline.plans.refunds import needless_charges, propose_refunds, read_proposals
from ledgerline.plans.retries import retry_results_by_step
from ledgerline.workspace import table_versions

DAY = dt.timedelta(days=1)
LADDER = {(1, 1): (Decimal("10.00"), 30), (1, 2): (Decimal("2.50"), 7), (2, 1): (Decimal("0.99"), 0)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    start = dt.datetime(2022, 3, 1)
    rows = []
    for k in range(600):
        # Subscription 0 is charged several times a day.
        subscription = rng.choice((0, 0, rng.randrange(1, 30)))
        at = start + dt.timedelta(hours=rng.randrange(60 * 24 if subscription else 5 * 24))
        dated = at.date() - rng.randrange(3) * DAY if rng.random() < 0.95 else None
        rows.append((k, subscription, rng.choice((1, 1, 2, None)), rng.choice((1, 2, 3)), dated, rng.choice((0, 1, 1, 2)), at))
    return rows


@pytest.fixture(scope="module")
def tables(spark, rows):
    names = "transaction_id long, subscription_id long, product_id int, step int, transacted_on date, transaction_status int, recorded_at timestamp_ntz"
    tariffs = [(p, s, "plan", str(price).replace(".", ","), days) for (p, s), (price, days) in LADDER.items()]
    return (
        spark.createDataFrame(rows, names),
        spark.createDataFrame(tariffs, "product_id int, step int, step_label string, price string, access_days int"),
    )


@pytest.mark.parametrize("hours", [1, 24, 30, 168])
def test_retries(tables, rows, hours):
    series = defaultdict(list)
    for key, subscription, product, step, _, status, at in rows:
        series[subscription, product].append((at, key, step, status))
    declined, paid = Counter(), Counter()
    for (_, product), charges in series.items():
        charges.sort()
        for (at, _, step, status), after in zip(charges, [*charges[1:], None], strict=True):
            if status == 0:
                retried = after is not None and after[0] - at <= dt.timedelta(hours=hours)
                group = product, step, after[2] if retried else None
                declined[group] += 1
                paid[group] += retried and after[3] == 1
    found = {tuple(row[:3]): tuple(row[3:]) for row in retry_results_by_step(*tables, window_hours=hours).collect()}
    assert found == {
        group: (n, paid[group], paid[group] / n, paid[group] * LADDER.get((group[0], group[2]), (Decimal(0),))[0])
        for group, n in declined.items()
    }


def bought_days(rows):
    """Days bought by each charge, in the order in which charges count."""
    paid = [r for r in rows if r[5] == 1 and r[4] and (r[2], r[3]) in LADDER]
    for key, subscription, product, step, day, *_ in sorted(paid, key=lambda r: (r[4], r[0])):
        yield key, {(subscription, product, day + n * DAY) for n in range(max(LADDER[product, step][1], 1))}


def test_refunds_leave_access_as_it_was(tables, rows):
    covered, needless = set(), set()
    for key, days in bought_days(rows):
        if days <= covered:
            needless.add(key)
        covered |= days
    found = {row.transaction_id for row in needless_charges(*tables).collect()}
    assert found == needless and needless
    assert set().union(*(days for key, days in bought_days(rows) if key not in found)) == covered


def test_no_charge_is_proposed_twice(spark, tables, tmp_path):
    charges, tariffs = tables
    path = str(tmp_path / "proposals")
    assert read_proposals(spark, path).count() == 0
    early = charges.where(F.col("recorded_at") < F.lit(dt.datetime(2022, 3, 4)))
    first = propose_refunds(spark, early, tariffs, path).count()
    # A run that stops halfway leaves a folder without its completion mark.
    stopped = tmp_path / "proposals" / table_versions(spark, path)[1].rpartition("/")[2]
    stopped.mkdir()
    for _ in range(2):
        found = [row.transaction_id for row in propose_refunds(spark, charges, tariffs, path).collect()]
        assert len(found) == len(set(found)) > first > 0
        assert set(found) >= {row.transaction_id for row in needless_charges(charges, tariffs).collect()}


def test_profile_of_odd_values(spark):
    table = spark.createDataFrame(
        [(10, " "), (9, ""), (-3, "é"), (None, "Z"), (9, None)], "method_id int, method_name string"
    )
    found = column_profile_report({"payment_methods": table, "nothing": table.limit(0)}).collect()
    assert sorted(map(tuple, found)) == [
        ("nothing", "method_id", True, 0, 0, 0, 0, None, None),
        ("nothing", "method_name", True, 0, 0, 0, 0, None, None),
        ("payment_methods", "method_id", True, 5, 1, 0, 3, "-3", "10"),
        ("payment_methods", "method_name", True, 5, 1, 2, 4, "", "é"),
    ]
