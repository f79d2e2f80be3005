"""Access periods, earned revenue, revenue movements and outages against day-by-day counting on made-up charges."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerline.plans import access

DAY = dt.timedelta(days=1)
LADDER = {(1, 1): (Decimal("10.00"), 30), (1, 2): (Decimal("2.50"), 14), (2, 1): (Decimal("0.99"), 0)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    start = dt.date(2021, 1, 20)
    rows = [
        (k, rng.randrange(6), rng.choice((1, 1, 2, None)), rng.choice((1, 2, 3)), start + rng.randrange(500) * DAY, rng.choice((1, 2, None)), int(rng.random() < 0.7))
        for k in range(400)
    ]
    return [*rows, *((1000 + k, 1, 1, 1, start + 520 * DAY, 1, 0) for k in range(9)), (2000, 1, 1, 1, None, 1, 1)]


@pytest.fixture(scope="module")
def tables(spark, rows):
    names = "transaction_id long, subscription_id long, product_id int, step int, transacted_on date, method_id int, transaction_status int"
    tariffs = [(p, s, "plan", str(price).replace(".", ","), days) for (p, s), (price, days) in LADDER.items()]
    users = [(0, "7"), (1, " 007"), (2, "8"), (3, "x"), (4, "9")]
    return (
        spark.createDataFrame(rows, names),
        spark.createDataFrame(tariffs, "product_id int, step int, step_label string, price string, access_days int"),
        spark.createDataFrame(users, "subscription_id long, user_code string"),
    )


def paid(rows):
    return [(sub, product, day, *LADDER[product, step]) for _, sub, product, step, day, _, status in rows if status == 1 and day and (product, step) in LADDER]


def test_access_periods(tables, rows):
    covered, starts = defaultdict(set), Counter()
    for sub, product, day, _, days in paid(rows):
        covered[sub, product] |= {day + k * DAY for k in range(max(days, 1))}
        starts[sub, product, day] += 1
    expected = []
    for (sub, product), days in covered.items():
        for first in sorted(d for d in days if d - DAY not in days):
            last = first
            while last + DAY in days:
                last += DAY
            n = sum(c for (s, p, d), c in starts.items() if (s, p) == (sub, product) and first <= d <= last)
            expected.append((sub, product, first, last, n))
    assert sorted(map(tuple, access.subscription_access_periods(*tables[:2]).collect())) == sorted(expected)


def test_revenue_is_earned_day_by_day(tables, rows):
    billed, earned = Counter(), Counter()
    for _, product, day, price, days in paid(rows):
        days = max(days, 1)
        billed[product, day.replace(day=1)] += price
        for k in range(days):
            step = int(price * 100) * (k + 1) // days - int(price * 100) * k // days
            earned[product, (day + k * DAY).replace(day=1)] += Decimal(step) / 100
    found = sorted(map(tuple, access.revenue_recognition(*tables[:2]).collect()))
    open_amount = Counter()
    assert [row[:2] for row in found] == sorted(earned)
    for product, month, got_billed, got_earned, deferred in found:
        open_amount[product] += billed[product, month] - earned[product, month]
        assert (got_billed, got_earned, deferred) == (billed[product, month], earned[product, month], open_amount[product])
    assert not any(open_amount.values())


def test_revenue_movements(tables, rows):
    owner = {0: 7, 1: 7, 2: 8, 4: 9}
    revenue = Counter()
    for sub, _, day, price, _ in paid(rows):
        if sub in owner:
            revenue[owner[sub], day.replace(day=1)] += price
    found = access.revenue_movement_by_month(*tables).orderBy("month").collect()
    assert len(found) == 48
    previous = None
    for row in found:
        expected = Counter()
        for user in (7, 8, 9):
            now, before = revenue[user, row.month], revenue[user, previous]
            earlier = any(u == user and m < row.month and v for (u, m), v in revenue.items() if m)
            kind = None
            if now and not earlier:
                kind = "new_revenue"
            elif now and not before:
                kind = "returning"
            elif now > before:
                kind = "expansion"
            elif before and not now:
                kind = "lost"
            elif now < before:
                kind = "contraction"
            expected[kind] += abs(now - before)
            expected["opening"] += before
            expected["closing"] += now
        assert {k: v for k, v in row.asDict().items() if k != "month"} == {k: expected[k] for k in row.asDict() if k != "month"}
        previous = row.month


def test_outages(tables, rows):
    attempts, declined = Counter(), Counter()
    for *_, day, method, status in rows:
        if day:
            attempts[method, day] += 1
            declined[method, day] += status == 0
    found = {(r.method_id, r.day): r for r in access.payment_outage_days(tables[0]).collect()}
    assert set(found) == set(attempts)
    for (method, day), row in found.items():
        window = [(method, day - k * DAY) for k in range(1, 29)]
        total, bad = sum(attempts[w] for w in window), sum(declined[w] for w in window)
        n, d = attempts[method, day], declined[method, day]
        assert (row.attempts, row.declined) == (n, d)
        if not total:
            assert row.expected_declined is None and not row.is_outage
            continue
        rate = bad / total
        assert row.expected_declined == pytest.approx(n * rate)
        assert row.is_outage == (d >= 5 and d - n * rate > 3.3 * (n * rate * (1 - rate)) ** 0.5)
