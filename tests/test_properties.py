"""Property-based checks of the cleaning rules and a report law, on values
generated by hypothesis (all made up)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import decimal_comma, user_key
from ledgerline.plans import subscriptions

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.one_of(
    st.integers(min_value=0, max_value=10**18 - 1).map(str),
    st.integers(min_value=0, max_value=10**12).map(lambda n: str(n).zfill(12)),
    st.integers(min_value=0, max_value=10**9).map(lambda n: f" {n} "),
    st.text(alphabet="0123456789 .u-#ND", max_size=8),
    st.none(),
)


def python_user_key(code):
    if code is None:
        return None
    text = code.strip(" ")
    return int(text) if re.fullmatch(r"[0-9]{1,18}", text) else None


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=60))
def test_user_key_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "code string")
    assert [r[0] for r in df.select(user_key("code")).collect()] == [python_user_key(v) for v in values]


prices = st.one_of(
    st.tuples(st.integers(0, 999), st.sampled_from([",", "."]), st.integers(0, 99)).map(lambda t: f"{t[0]}{t[1]}{t[2]}"),
    st.text(alphabet="0123456789,.a ", max_size=7),
)


def python_price(text):
    from decimal import ROUND_HALF_UP, Decimal

    if text is None or not re.fullmatch(r"[0-9]+([.,][0-9]+)?", text):
        return None
    return Decimal(text.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)


@SETTINGS
@given(st.lists(prices, min_size=1, max_size=60))
def test_decimal_comma_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price string")
    assert [r[0] for r in df.select(decimal_comma("price")).collect()] == [python_price(v) for v in values]


subscription_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.dates(min_value=dt.date(2021, 1, 1), max_value=dt.date(2025, 6, 30))),
    ),
    max_size=40,
)


@SETTINGS
@given(subscription_rows)
def test_active_and_cancelled_partition_the_table(spark, rows):
    df = spark.createDataFrame(
        [(i, "1", p, dt.date(2021, 1, 1), c) for i, (p, c) in enumerate(rows)],
        "subscription_id bigint, user_code string, product_id int, subscribed_on date, cancelled_on date",
    )
    active = {r[0]: r[1] for r in subscriptions.active_by_product(df).collect()}
    cancelled = {r[0]: r[1] for r in subscriptions.cancelled_by_product(df).collect()}
    total = {r[0]: r[1] for r in df.groupBy("product_id").agg(F.count(F.lit(1))).collect()}
    assert {k: active.get(k, 0) + cancelled.get(k, 0) for k in total} == total
    assert 0 not in active.values() and 0 not in cancelled.values()
