"""Streaming jobs on made-up charges that arrive in several files, with the
query stopped and restarted in between."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from decimal import Decimal
from ledgerline.streaming.landing import land_files_stream, landed_per_file

SCHEMA = (
    "transaction_id bigint, subscription_id bigint, product_id int, step int, transacted_on date, "
    "method_id int, transaction_status int, recorded_at timestamp_ntz"
)


def _arrive(spark, rows, folder, index):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{index}"))


def _charge(tid, day, status=1, product=1, step=1):
    return (tid, 10, product, step, day, 1, status, dt.datetime.combine(day, dt.time(12)))


def test_landing_what_is_there_ends_and_goes_on_later(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for number in (1, 2, 3):
        (tmp_path / "in" / f"{number}.csv").write_text("header\n" + ";".join("1" * 7) + "\n" * number)
        if number > 1:
            query = land_files_stream(
                spark, str(tmp_path / "in" / "*.csv"), "transactions", str(tmp_path / "lake"), str(tmp_path / "cp"), available_now=True
            )
            assert query.awaitTermination(60)
    landed = landed_per_file(spark, str(tmp_path / "lake")).collect()
    assert sorted((row.source_path[-5:], row.landed) for row in landed) == [("1.csv", 1), ("2.csv", 1), ("3.csv", 1)]


def _state_files(tmp_path, ending):
    return glob.glob(str(tmp_path / "cp" / "state" / "**" / f"*.{ending}"), recursive=True)
