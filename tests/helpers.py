"""Comparison helpers for report results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(spark_df, duck_rows):
    got = rows_of(spark_df.collect())
    want = rows_of(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
