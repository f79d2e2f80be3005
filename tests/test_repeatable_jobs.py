"""Jobs that are repeated, interrupted or fed unusual rows (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import jobs, payments, revenue
from ledgerline.tables import LakeTables
from ledgerline.workspace import table_versions


def _arrivals(spark):
    rows = [(n, dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)) for n in range(100)]
    return spark.createDataFrame(rows, "transaction_id long, recorded_at timestamp_ntz")


def test_a_run_stopped_before_its_mark_loads_nothing_twice(spark, tmp_path):
    source, lake, state = _arrivals(spark), str(tmp_path / "lake"), str(tmp_path / "state")
    first, second, third = (dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in (30, 60, 99))
    jobs.run_increment(spark, source, lake, state, first)
    assert jobs.read_increments(spark, lake, f"{state}-of-nothing") is None
    jobs.append_increment(source, lake, first, second)  # stops here: the mark is never stored
    assert jobs.read_increments(spark, lake, state).agg(F.max("recorded_at")).first()[0] == first
    jobs.run_increment(spark, source, lake, state, third)
    assert jobs.read_increments(spark, lake, state).count() == 100
    loads = spark.read.parquet(lake).groupBy("transaction_id").count()
    assert loads.count() == 100 and loads.agg(F.max("count")).first()[0] == 1


def test_a_month_of_declined_charges_nets_to_zero(spark):
    charges = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 3, 5), 0), (2, 1, 1, dt.date(2024, 4, 5), 1)],
        "transaction_id long, product_id int, step int, transacted_on date, transaction_status int",
    )
    tariffs = spark.createDataFrame(
        [(1, 1, "plan", "10,00", 30)], "product_id int, step int, step_label string, price string, access_days int"
    )
    months = {row[0]: [float(v) for v in row[1:]] for row in revenue.net_revenue_by_month(charges, tariffs).collect()}
    assert months[dt.date(2024, 3, 1)] == [0.0, 0.0, 0.0]
    assert months[dt.date(2024, 4, 1)] == [10.0, 0.0, 10.0]


def test_recovery_by_any_product_of_the_subscription_within_a_week(spark):
    day = dt.date(2024, 5, 1)
    rows = [
        (10, 1, day, 0),
        (10, 2, day + dt.timedelta(days=7), 1),
        (11, 1, day, 0),
        (11, 1, day + dt.timedelta(days=8), 1),
        (12, 2, day, 0),
        (12, 2, day, 0),
        (12, 2, day, 1),
        (13, 2, None, 0),
    ]
    charges = spark.createDataFrame(rows, "subscription_id long, product_id int, transacted_on date, transaction_status int")
    got = {row.product_id: (row.declined, row.recovered) for row in payments.failed_charge_recovery(charges).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_validation_writes_every_record_to_one_side(spark, sf001, tmp_path):
    lines = LakeTables(spark, sf001).extract_lines()
    bad = jobs.validate_extracts(spark, lines, str(tmp_path / "bad"), str(tmp_path / "good"))
    good = spark.read.parquet(str(tmp_path / "good"))
    keys = ["file_name", "line_number"]
    assert good.count() > bad.count() > 0
    assert good.join(bad, keys, "left_semi").count() == 0


def test_table_versions_skip_what_was_never_finished(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert table_versions(spark, folder) == (None, f"{folder}/v000001")
    spark.range(3).write.parquet(f"{folder}/v000001")
    (tmp_path / "table" / "v000002").mkdir()
    assert table_versions(spark, folder) == (f"{folder}/v000001", f"{folder}/v000003")
