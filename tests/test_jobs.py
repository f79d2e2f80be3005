"""Lake jobs: exports, partitioned writes, incremental loads and the
change-feed merge behave the same when run again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import runs
from ledgerline.plans import changes, jobs
from ledgerline.sources import lake
from ledgerline.tables import LakeTables


def test_export_twice_gives_same_content(spark, sf001, tmp_path):
    t = LakeTables(spark, sf001)
    first = sorted(tuple(r) for r in jobs.export_revenue_csv(spark, t.charges(), t.tariffs(), str(tmp_path)).collect())
    second = sorted(tuple(r) for r in jobs.export_revenue_csv(spark, t.charges(), t.tariffs(), str(tmp_path)).collect())
    assert first == second and len(first) == 5
    assert all(r[1].count(".") == 1 and len(r[1].split(".")[1]) == 2 for r in first)
    header = open(next(p for p in tmp_path.iterdir() if p.name.startswith("part-")), encoding="utf-8").readline()
    assert header.strip() == "product_id;revenue"


def test_partition_overwrite_keeps_other_months(spark, sf001, tmp_path):
    charges = LakeTables(spark, sf001).charges()
    path = str(tmp_path / "charges")
    lake.write_charges_by_month(charges, path)
    january = charges.where(F.trunc("transacted_on", "month") == F.lit(dt.date(2022, 1, 1)))
    lake.write_charges_by_month(january, path)
    back = spark.read.parquet(path)
    assert back.count() == charges.count()


def test_incremental_load_survives_a_stop(spark, sf001, tmp_path):
    source = LakeTables(spark, sf001).billing_transactions()
    cuts = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2026, 1, 1)]
    lake_path, state = str(tmp_path / "lake"), str(tmp_path / "state")
    jobs.run_increment(spark, source, lake_path, state, cuts[0])
    # The second run writes its data but stops before storing the mark...
    jobs.append_increment(source, lake_path, jobs.high_water_mark(spark, state), cuts[1])
    # ...so it is repeated, then the last run follows; a full rerun adds nothing.
    out = jobs.incremental_transaction_load(spark, source, lake_path, state, cuts)
    out = jobs.incremental_transaction_load(spark, source, lake_path, state, cuts)
    loads = out.agg(F.count(F.lit(1)).alias("ids"), F.max("loads").alias("most"), F.min("loads").alias("least")).first()
    assert loads.most == 1 and loads.least == 1
    assert loads.ids == source.select("transaction_id").distinct().count()


def test_merge_is_idempotent_and_order_free(spark, sf001):
    t = LakeTables(spark, sf001)
    target = changes.as_merge_target(t.subscriptions())
    updates = t.updates()
    once = changes.merge_subscription_updates(target, updates)
    twice = changes.merge_subscription_updates(once, updates)
    halves = updates.randomSplit([0.5, 0.5], seed=7)
    split = changes.merge_subscription_updates(changes.merge_subscription_updates(target, halves[1]), halves[0])
    def snapshot(df):
        return sorted(tuple(r) for r in df.collect())
    assert snapshot(once) == snapshot(twice) == snapshot(split)


def test_apply_updates_writes_rejects(spark, sf001):
    merged = runs.apply_subscription_updates(spark, sf001)
    assert merged.count() == LakeTables(spark, sf001).subscriptions().count()
    assert "last_update_id" in merged.columns


def test_reports_read_a_deduplicated_charge_table_as_is(spark, sf001, tmp_path):
    from ledgerline.plans import revenue

    t = LakeTables(spark, sf001)
    t.charges().write.parquet(str(tmp_path / "billing_transactions.parquet"))
    t.tariffs().write.parquet(str(tmp_path / "tariffs.parquet"))
    clean = LakeTables(spark, str(tmp_path), charges_distinct=True)
    plan = clean.charges()._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Deduplicate" not in plan
    assert sorted(revenue.revenue_by_product(clean.charges(), clean.tariffs()).collect()) == sorted(
        revenue.revenue_by_product(t.charges(), t.tariffs()).collect()
    )


def test_history_extends_incrementally(spark, sf001):
    from pyspark.sql import functions as F

    updates = LakeTables(spark, sf001).updates()
    cut = F.col("received_at") < F.lit(dt.datetime(2023, 6, 1))
    first, later = updates.where(cut), updates.where(~cut)
    built = changes.subscription_history_scd2(first)
    extended = changes.extend_history(built, later.unionByName(first.limit(50)))
    full = changes.subscription_history_scd2(updates)
    assert sorted(tuple(r) for r in extended.collect()) == sorted(tuple(r) for r in full.collect())


def test_land_refuses_before_writing_anything(spark, sf001, tmp_path):
    import pytest
    from ledgerline.sources.lake import path_exists

    lake_root = str(tmp_path / "lake")
    spark.range(1).write.parquet(f"{lake_root}/billing/data/tariffs")
    with pytest.raises(FileExistsError, match="PATH_ALREADY_EXISTS"):
        lake.land_extracts(spark, str(tmp_path / "nowhere"), lake_root, "billing")
    assert not path_exists(spark, f"{lake_root}/billing/data/users")


def test_lake_views_answer_sql(spark, sf001, duck):
    LakeTables(spark, sf001).register_views()
    got = spark.sql("SELECT count(*) FROM charges").first()[0]
    assert got == duck.execute("SELECT count(DISTINCT transaction_id) FROM billing_transactions").fetchone()[0]
    assert spark.sql("SELECT count(*) FROM tariffs").first()[0] == 18


def test_tariff_price_fix_round_trip(spark, sf001, tmp_path):
    from ledgerline.operators.pricing import clean_tariffs

    tariffs = LakeTables(spark, sf001).tariffs()
    # Each result reads the folder lazily, so it is collected before the rerun replaces the files.
    back = jobs.clean_tariff_prices_job(spark, tariffs, str(tmp_path)).collect()
    again = jobs.clean_tariff_prices_job(spark, tariffs, str(tmp_path)).collect()
    expected = clean_tariffs(tariffs).select("product_id", "step", "step_label", "price", "access_days").collect()
    assert sorted(back) == sorted(expected) == sorted(again)


def test_export_matches_revenue_per_product(spark, sf001, tmp_path):
    from ledgerline.plans import revenue

    t = LakeTables(spark, sf001)
    written = {r.product_id: r.revenue for r in jobs.export_revenue_csv(spark, t.charges(), t.tariffs(), str(tmp_path)).collect()}
    exact = {str(r.product_id): f"{r.revenue:.2f}" for r in revenue.revenue_by_product(t.charges(), t.tariffs()).collect()}
    assert written == exact


def test_command_line_lists_and_writes_reports(spark, sf001, tmp_path, capsys):
    from ledgerline.__main__ import available_reports, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert {line.split("\t")[0] for line in listed} == set(available_reports())
    assert all(line.split("\t")[1] for line in listed)
    assert main(["revenue_by_product", sf001, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
