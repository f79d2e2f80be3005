"""Tables above a size are dealt to more tasks, with the same results."""

from __future__ import annotations

import pytest

from ledgerline import runs, workspace
from ledgerline.tables import LakeTables


@pytest.fixture
def small_lots(monkeypatch):
    """Makes every table count as a large one."""
    return lambda: monkeypatch.setattr(workspace, "LOT_BYTES", 4096)


def test_tasks_for_charges_grow_with_the_table(spark, sf001, small_lots):
    t = LakeTables(spark, sf001)
    assert t.charge_lots() is None
    before = sorted(t.charges().select("transaction_id").collect())
    small_lots()
    assert t.charge_lots() > spark.sparkContext.defaultParallelism
    assert t.charges().rdd.getNumPartitions() == t.charge_lots()
    assert sorted(t.charges().select("transaction_id").collect()) == before


@pytest.mark.parametrize("report", [runs.subscription_access_periods, runs.failed_charge_recovery])
def test_reports_on_large_tables_are_the_same(spark, sf001, small_lots, report):
    before = sorted(report(spark, sf001).collect(), key=str)
    small_lots()
    assert sorted(report(spark, sf001).collect(), key=str) == before
