"""Models: the trend forecast against a brute-force least-squares fit, and
the classifiers and clustering by held-out quality and reproducibility."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerline import runs
from ledgerline.plans import models, revenue
from ledgerline.tables import LakeTables
from tests.fixture import small_tables


def _months_since_2000(d):
    return (d.year - 2000) * 12 + d.month - 1


def test_forecast_matches_least_squares(spark, sf001, duck):
    history = duck.execute(revenue.REVENUE_BY_MONTH_SQL).fetchall()
    by_product: dict = {}
    for product, month, _, value in history:
        if product is not None and month is not None:
            by_product.setdefault(product, []).append((_months_since_2000(month), float(value)))
    got = runs.revenue_forecast(spark, sf001).collect()
    assert {r.product_id for r in got} == set(by_product)
    for r in got:
        points = sorted(by_product[r.product_id])
        x = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points])
        slope, intercept = np.polyfit(x, y, 1)
        assert r.trend_per_month == pytest.approx(slope, rel=1e-6)
        assert r.forecast_revenue == pytest.approx(max(intercept + slope * _months_since_2000(r.month), 0.0), rel=1e-6)
        train = [(a, b) for a, b in points if a <= points[-1][0] - 3]
        held = [(a, b) for a, b in points if a > points[-1][0] - 3]
        s2, i2 = np.polyfit([a for a, _ in train], [b for _, b in train], 1)
        mae = np.mean([abs(max(i2 + s2 * a, 0.0) - b) for a, b in held])
        assert r.holdout_mae == pytest.approx(mae, rel=1e-6)
        assert _months_since_2000(r.month) > points[-1][0]


def test_churn_model_scores_active_subscriptions(spark, sf001):
    scored = runs.churn_propensity_model(spark, sf001)
    active = LakeTables(spark, sf001).subscriptions().where(F.col("cancelled_on").isNull()).count()
    rows = scored.collect()
    assert len(rows) == active == len({r.subscription_id for r in rows})
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert rows[0].holdout_auc > 0.5


def test_churn_features_do_not_see_the_cancellation(spark):
    day = dt.date(2024, 6, 1)
    tables = small_tables(spark)
    users = tables["users"].withColumn("age", F.lit(30))
    features = [
        models.churn_features(
            tables["subs"].withColumn("cancelled_on", F.lit(cancelled).cast("date")), tables["charges"], users, day
        )
        for cancelled in (None, dt.date(2024, 6, 2), dt.date(2024, 8, 30))
    ]
    first, *others = [sorted(tuple(row) for row in rows.collect()) for rows in features]
    assert first and all(rows == first for rows in others)


def test_decline_model_scores_every_attempt(spark, sf001):
    scored = runs.payment_decline_model(spark, sf001)
    summary = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("transaction_id").alias("ids"),
        F.min("decline_probability").alias("lo"), F.max("decline_probability").alias("hi"),
        F.avg(F.col("holdout").cast("double")).alias("held"), F.first("holdout_auc").alias("auc"),
    ).first()
    distinct = LakeTables(spark, sf001).billing_transactions().select("transaction_id").distinct().count()
    assert summary.n == summary.ids == distinct
    assert 0.0 <= summary.lo <= summary.hi <= 1.0
    assert 0.15 < summary.held < 0.25
    assert summary.auc > 0.5


def test_segments_cover_every_user_reproducibly(spark, sf001):
    first = {r.user_id: r.segment for r in runs.user_segments(spark, sf001).collect()}
    second = {r.user_id: r.segment for r in runs.user_segments(spark, sf001).collect()}
    users = LakeTables(spark, sf001).user_accounts().select("user_id").distinct().count()
    assert len(first) == users and first == second
    sizes = Counter(first.values())
    assert 2 <= len(sizes) <= 4
    assert min(sizes.values()) >= 0.01 * users


def test_rows_counted_once_train_the_same_model(spark):
    # Made-up attempts: few different features, each held by many rows.
    rows = spark.range(4000).selectExpr(
        "id % 3 AS kind",
        "CAST(id % 7 AS double) AS tries",
        "CAST(xxhash64(id) % 5 > id % 3 AS double) AS label",
        "id % 5 = 0 AS holdout",
    )
    alike = models.counted(rows, rows.columns)
    assert alike.count() < 100
    plain, plain_auc = models._fit_and_score(rows, ["kind"], ["tries"])
    weighted, auc = models._fit_and_score(alike, ["kind"], ["tries"], weightCol="alike")
    chances = [
        [r.p for r in m.transform(rows.select("kind", "tries").distinct()).orderBy("kind", "tries").select(
            vector_to_array("probability")[1].alias("p")).collect()]
        for m in (plain, weighted)
    ]
    assert chances[1] == pytest.approx(chances[0], abs=1e-4)
    assert auc == pytest.approx(plain_auc, abs=1e-6)
