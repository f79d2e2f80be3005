"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math


from ledgerline import runs
from ledgerline.tables import LakeTables


def test_distinct_payers_within_five_percent(spark, sf001, duck):
    exact = dict(duck.execute(
        "SELECT CAST(date_trunc('month', transacted_on) AS DATE), count(DISTINCT subscription_id) FROM billing_transactions "
        "WHERE transaction_status = 1 AND transacted_on IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.payers for r in runs.approx_distinct_payers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, sf001):
    charges = LakeTables(spark, sf001).charges()
    per_sub = charges.groupBy("product_id", "subscription_id").count().collect()
    by_product: dict = {}
    for r in per_sub:
        by_product.setdefault(r.product_id, []).append(r["count"])
    for r in runs.approx_charges_per_subscription_quantiles(spark, sf001).collect():
        values = by_product[r.product_id]
        assert r.subscriptions == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_sample_is_reproducible_and_stratified(spark, sf001):
    a = runs.sample_transactions_by_product(spark, sf001)
    b = runs.sample_transactions_by_product(spark, sf001)
    assert sorted(r.transaction_id for r in a.collect()) == sorted(r.transaction_id for r in b.collect())
    assert a.select("transaction_id").distinct().count() == a.count()
    sizes = {r.product_id: r["count"] for r in a.groupBy("product_id").count().collect()}
    totals = {r.product_id: r["count"] for r in LakeTables(spark, sf001).charges().groupBy("product_id").count().collect()}
    for product, n in totals.items():
        expected = 0.01 * n
        assert abs(sizes.get(product, 0) - expected) <= 4 * math.sqrt(expected * 0.99) + 1


def test_top_places_within_bounds(spark, sf001, duck):
    exact = duck.execute(
        "SELECT u.city, u.state, count(*) FROM billing_transactions c "
        "JOIN subscriptions s ON s.subscription_id = c.subscription_id "
        "JOIN (SELECT DISTINCT * FROM user_accounts) u ON u.user_id = CASE WHEN regexp_full_match(trim(s.user_code), '[0-9]{1,18}') "
        "THEN CAST(trim(s.user_code) AS BIGINT) END GROUP BY 1, 2 ORDER BY 3 DESC").fetchall()
    counts = {(c, s): n for c, s, n in exact}
    c10 = exact[9][2]
    got = runs.approx_top_places_by_charges(spark, sf001).collect()
    assert len(got) == 10
    listed = {(r.city, r.state) for r in got}
    for r in got:
        assert abs(r.charges - counts[(r.city, r.state)]) <= 0.01 * counts[(r.city, r.state)]
        assert counts[(r.city, r.state)] >= 0.99 * c10
    for place, n in counts.items():
        if n > 1.01 * c10:
            assert place in listed
