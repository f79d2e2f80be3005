"""Parts of the nightly refresh, on made-up rows."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest

from ledgerline.plans import refresh
from ledgerline.plans.changes import unknown_subscription_updates


def _table(write):
    """Stands for a DataFrame: ``write`` is called with the path it is written to."""
    return SimpleNamespace(write=SimpleNamespace(mode=lambda _: SimpleNamespace(parquet=write)))


def test_tables_are_written_at_the_same_time():
    both = threading.Barrier(2, timeout=20)
    written = []

    def write(path):
        both.wait()
        written.append(path)

    refresh.write_tables({"a": _table(write), "b": _table(write)})
    assert sorted(written) == ["a", "b"]


def test_a_table_that_fails_is_reported():
    def fail(path):
        raise OSError(path)

    with pytest.raises(OSError, match="b"):
        refresh.write_tables({"a": _table(lambda path: None), "b": _table(fail)})


def test_updates_of_unknown_subscriptions_keep_missing_ids_and_repeats(spark):
    updates = spark.createDataFrame([(1, 10), (2, 11), (3, 11), (4, None)], "update_id bigint, subscription_id bigint")
    held = spark.createDataFrame([(10,), (None,)], "subscription_id bigint")
    rejects = unknown_subscription_updates(updates, held)
    assert rejects.columns == ["update_id", "subscription_id"]
    assert sorted(r.update_id for r in rejects.collect()) == [2, 3, 4]
    assert "explode" not in rejects._jdf.queryExecution().optimizedPlan().toString()
