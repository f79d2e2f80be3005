"""Cleaning expressions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerline.functions import (
    date_text,
    decimal_comma,
    digits_only,
    gender_code,
    integer_text,
    place_key,
    state_key,
    status_key,
    user_key,
)


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_user_key(spark):
    codes = ["10000002", "000010000002", " 10000002", "10000002 ", "u123", "TESTE", "#N/D", "123.0", "", None, "-5", "+5",
             "1234567890123456789", "123456789012345678", "12\n"]
    want = [10000002, 10000002, 10000002, 10000002, None, None, None, None, None, None, None, None,
            None, 123456789012345678, None]
    assert _one_column(spark, codes, user_key) == want


def test_decimal_comma(spark):
    texts = ["7,49", "5,9", "9.90", "12", "1.234,56", "abc", "", None, "7,499", ",5"]
    want = [decimal.Decimal("7.49"), decimal.Decimal("5.90"), decimal.Decimal("9.90"), decimal.Decimal("12.00"),
            None, None, None, None, decimal.Decimal("7.50"), None]
    assert _one_column(spark, texts, decimal_comma) == want


def test_date_text(spark):
    texts = ["2019-03-04 00:00:00.000", "2020-02-17 09:30:00.000", "2024-01-31", "04/03/2019", "NULL", "", None,
             "2024-02-30", "2024-01-31 23:59", "2024-01-31T10:00:00"]
    want = [dt.date(2019, 3, 4), dt.date(2020, 2, 17), dt.date(2024, 1, 31), None, None, None, None,
            None, dt.date(2024, 1, 31), None]
    assert _one_column(spark, texts, date_text) == want


def test_integer_text(spark):
    assert _one_column(spark, ["12", "-3", "+4", "1.0", "x", "", " 5"], integer_text) == [12, -3, 4, None, None, None, None]


def test_place_key_merges_case_accents_and_spacing(spark):
    # Made-up place names.
    cities = ["São Paulo", "sao paulo", "  SÃO   PAULO ", "São Paulo", "Goiânia", "", "   ", None]
    got = _one_column(spark, cities, place_key)
    assert got[:4] == ["SAO PAULO"] * 4
    assert got[4] == "GOIANIA"
    assert got[5:] == [None, None, None]


def test_state_status_gender_digits(spark):
    assert _one_column(spark, [" sp", "RJ ", None], state_key) == ["SP", "RJ", None]
    assert _one_column(spark, ["Active ", " Canceled", "CANCELLED", None], status_key) == ["ACTIVE", "CANCELED", "CANCELLED", None]
    assert _one_column(spark, ["F", "m", "F ", "Feminino", "Masculino", "N", "", None], gender_code) == [
        "F", "M", "F", "F", "M", None, None, None]
    # Made-up phone numbers.
    assert _one_column(spark, ["(555) 0123-4567", "+55 5 0660 4306", "n/a", None], digits_only) == [
        "55501234567", "55506604306", None, None]


def test_cleaning_queries_match_python(spark, sf001, odd_dir):
    from decimal import ROUND_HALF_UP, Decimal
    import re

    from ledgerline import runs

    for folder in (sf001, odd_dir):
        for r in runs.clean_decimal_comma(spark, folder).collect():
            text = r.price_text
            want = (
                Decimal(text.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if text is not None and re.fullmatch(r"[0-9]+([.,][0-9]+)?", text)
                else None
            )
            assert r.price == want
        for r in runs.clean_date(spark, folder).collect():
            m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?", r.created_text or "")
            assert r.created_on == (dt.date.fromisoformat(m.group(1)) if m else None)
