"""Reports that compare timestamps give the same rows whatever the session
time zone is."""

from __future__ import annotations

from ledgerline import runs
from ledgerline.plans import changes, lifecycle
from tests.helpers import assert_same_rows


def test_results_do_not_depend_on_session_time_zone(spark, sf001, duck):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same_rows(runs.subscription_state_as_of(spark, sf001), duck.execute(changes.SUBSCRIPTION_STATE_AS_OF_SQL).fetchall())
        assert_same_rows(runs.late_arrival_report(spark, sf001), duck.execute(lifecycle.LATE_ARRIVAL_REPORT_SQL).fetchall())
        assert_same_rows(runs.subscription_history_scd2(spark, sf001), duck.execute(changes.SUBSCRIPTION_HISTORY_SCD2_SQL).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
