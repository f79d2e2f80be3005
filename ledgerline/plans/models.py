"""Models on the billing tables, trained with Spark MLlib.

Features are built with the same DataFrame operators as the reports
(aggregated per subscription or per user before any join, so hot keys
collapse first) and the estimators train on the executors. Rows are split
into training and holdout sets by a seeded hash of their id, so the split is
reproducible and independent of partitioning; the holdout quality is
reported beside every prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import price_charges, spread_join, with_user_key
from ledgerline.workspace import checkpoint_root

HOLDOUT_FRACTION = 0.2
#: Stands for a missing day in join keys.
NO_DAY = dt.date(1000, 1, 1)


def holdout_flag(id_column: str, seed: int = 7, fraction: float = HOLDOUT_FRACTION) -> F.Column:
    """True for the rows kept out of training: a seeded hash of the id falls
    in the lowest ``fraction`` of the hash range."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11)
    return (bits.cast("double") / F.lit(float(2**53))) < F.lit(fraction)


def materialise(rows: DataFrame) -> DataFrame:
    """Writes the feature rows once to the session's checkpoint folder and
    reads them back, so the several passes of training, evaluation and
    scoring do not recompute the joins, and a lost executor costs a re-read
    rather than a recomputation."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _classifier(categorical: list[str], numeric: list[str], **training) -> Pipeline:
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=categorical, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, **training),
        ]
    )


def counted(rows: DataFrame, columns: list[str], name: str = "alike") -> DataFrame:
    """Each different combination of ``columns`` once, with the number of rows that hold it."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias(name))


def _fit_and_score(rows: DataFrame, categorical: list[str], numeric: list[str], **weight):
    """Trains on the non-holdout rows with a label; returns (model, holdout AUC).
    ``weightCol`` names the column that tells how many rows each one stands for."""
    labelled = rows.where(F.col("label").isNotNull())
    train = labelled.where(~F.col("holdout"))
    test = labelled.where(F.col("holdout"))
    model = _classifier(categorical, numeric, **weight).fit(train)
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", **weight
    ).evaluate(model.transform(test))
    return model, auc


def churn_features(subscriptions: DataFrame, charges: DataFrame, users: DataFrame, day: dt.date) -> DataFrame:
    """What was known on ``day`` about the subscriptions running then: product,
    owner's age, days since the start, and the charges dated up to that day.
    ``cancelled_on`` only tells whether a subscription still ran."""
    on = F.lit(day)
    history = (
        charges.where(F.col("transacted_on") <= on)
        .groupBy("subscription_id")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.count_if(F.col("transaction_status") == 0).alias("declines"),
            F.count_if(F.col("transaction_status").isin(2, 3)).alias("reversals"),
        )
    )
    ages = users.select("user_id", F.when(F.col("age").between(1, 120), F.col("age")).cast("double").alias("age"))
    counts = [F.coalesce(name, F.lit(0)).cast("double").alias(name) for name in ("charges", "declines", "reversals")]
    running = (
        with_user_key(subscriptions.select("subscription_id", "user_code", "product_id", "subscribed_on", "cancelled_on"))
        .where(F.col("cancelled_on").isNull() | (F.col("cancelled_on") > on))
        .join(history, "subscription_id", "left")
    )
    return (
        spread_join(running, ages, ["user_id"], "subscription_id", "left")
        .select(
            "subscription_id",
            "product_id",
            F.coalesce(F.col("product_id"), F.lit(0)).alias("product"),
            F.coalesce(F.greatest(F.datediff(on, "subscribed_on"), F.lit(0)), F.lit(0)).cast("double").alias("days_since_start"),
            *counts,
            "age",
        )
        .withColumn("declined_share", F.when(F.col("charges") > 0, F.col("declines") / F.col("charges")).otherwise(0.0))
    )


def churn_propensity_model(
    subscriptions: DataFrame,
    charges: DataFrame,
    users: DataFrame,
    snapshot_day: dt.date = dt.date(2024, 12, 31),
    horizon_days: int = 90,
) -> DataFrame:
    """Chance that each active subscription is cancelled within ``horizon_days``
    -> (subscription_id, product_id, churn_probability, holdout_auc).

    The model looks back: it learns from the subscriptions that ran
    ``horizon_days`` before the snapshot, with only what was known then, and
    the label says whether they were cancelled by the snapshot day. Today's
    active subscriptions are scored on the same features as of the snapshot.
    """
    observed = snapshot_day - dt.timedelta(days=horizon_days)
    ended = subscriptions.select(
        "subscription_id",
        F.coalesce(F.col("cancelled_on") <= F.lit(snapshot_day), F.lit(False)).cast("double").alias("label"),
    )
    started = subscriptions.where(F.col("subscribed_on") <= F.lit(observed))
    past = materialise(
        churn_features(started, charges, users, observed)
        # As many rows as there are subscriptions: merged, never sent whole to every executor.
        .join(ended.hint("merge"), "subscription_id")
        .withColumn("holdout", holdout_flag("subscription_id"))
    )
    active = churn_features(subscriptions.where(F.col("cancelled_on").isNull()), charges, users, snapshot_day)
    ages = Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="median").fit(past)
    numeric = ["days_since_start", "charges", "declines", "reversals", "declined_share", "age_filled"]
    model, auc = _fit_and_score(ages.transform(past), ["product"], numeric)
    return model.transform(ages.transform(active)).select(
        "subscription_id",
        "product_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(auc).alias("holdout_auc"),
    )


def payment_decline_model(charges: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Trains a logistic model of declines on charge attempts and scores every
    attempt -> (transaction_id, declined, decline_probability, holdout,
    holdout_auc).

    Features: payment method (missing and unknown codes are categories of
    their own), product, ladder step, the subscription's product, and the
    subscription's history before the attempt's day (earlier attempts and
    declines). The history is counted per (subscription, day) and summed
    over earlier days, so a subscription billed every day is a window over
    its calendar days, not over its charges. Attempts find their history and
    their subscription's product by subscription and day, which spreads such a
    subscription over many tasks. Undated attempts have no history and are in
    nobody else's.
    """
    dated = charges.select(
        "transaction_id", "subscription_id", "product_id", "step", "method_id", "transacted_on", "transaction_status"
    )
    per_day = dated.groupBy("subscription_id", "transacted_on").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("transaction_status") == 0).alias("d")
    )
    before = Window.partitionBy("subscription_id").orderBy("transacted_on").rowsBetween(Window.unboundedPreceding, -1)
    known_day = F.col("transacted_on").isNotNull()
    subs = subscriptions.select("subscription_id", F.col("product_id").alias("subscribed_product"))
    prior = per_day.select(
        "subscription_id",
        F.coalesce("transacted_on", F.lit(NO_DAY)).alias("day"),
        F.coalesce(F.sum(F.when(known_day, F.col("n"))).over(before), F.lit(0)).cast("double").alias("prior_attempts"),
        F.coalesce(F.sum(F.when(known_day, F.col("d"))).over(before), F.lit(0)).cast("double").alias("prior_declines"),
    ).join(subs, "subscription_id", "left")
    rows = (
        dated.withColumn("day", F.coalesce("transacted_on", F.lit(NO_DAY)))
        .join(prior, ["subscription_id", "day"], "left")
        .select(
            "transaction_id",
            F.coalesce(F.col("method_id") + 1, F.lit(0)).alias("method"),
            F.coalesce("product_id", F.lit(0)).alias("product"),
            F.coalesce("step", F.lit(0)).alias("ladder_step"),
            F.coalesce("subscribed_product", F.lit(0)).alias("subscription_product"),
            F.coalesce("prior_attempts", F.lit(0.0)).alias("prior_attempts"),
            F.coalesce("prior_declines", F.lit(0.0)).alias("prior_declines"),
            (F.col("transaction_status") == 0).cast("double").alias("label"),
            holdout_flag("transaction_id").alias("holdout"),
        )
        .withColumn(
            "prior_decline_share",
            F.when(F.col("prior_attempts") > 0, F.col("prior_declines") / F.col("prior_attempts")).otherwise(0.0),
        )
    )
    rows = materialise(rows)
    categorical = ["method", "product", "ladder_step", "subscription_product"]
    numeric = ["prior_attempts", "prior_declines", "prior_decline_share"]
    # Training goes over its rows many times, so attempts with equal features are one row with their number as weight.
    # The scaler knows no weights, but the regression standardises by weight whatever scale it is given.
    alike = materialise(counted(rows, [*categorical, *numeric, "label", "holdout"]))
    model, auc = _fit_and_score(alike, categorical, numeric, weightCol="alike")
    return model.transform(rows).select(
        "transaction_id",
        F.col("label").cast("boolean").alias("declined"),
        vector_to_array("probability")[1].alias("decline_probability"),
        "holdout",
        F.lit(auc).alias("holdout_auc"),
    )


def user_segments(
    users: DataFrame,
    subscriptions: DataFrame,
    charges: DataFrame,
    tariffs: DataFrame,
    k: int = 4,
    snapshot_day: dt.date = dt.date(2024, 12, 31),
    seed: int = 42,
) -> DataFrame:
    """Clusters users with k-means on standardised age, tenure, products held
    and paid revenue -> (user_id, segment, age, tenure_days, products,
    paid_revenue).

    Tenure is the summed days of the user's subscriptions up to cancellation
    or the snapshot day. Users without subscriptions have zero tenure,
    products and revenue; a missing or impossible age takes the median. Tenure
    and revenue are clustered on a log scale, so that one account with
    thousands of subscriptions does not take a segment for itself.
    """
    snap = F.lit(snapshot_day)
    paid = price_charges(charges.where(F.col("transaction_status") == 1).select("subscription_id", "product_id", "step"), tariffs)
    per_sub_paid = paid.groupBy("subscription_id").agg(F.sum("price").alias("paid"))
    held = (
        with_user_key(subscriptions.select("subscription_id", "user_code", "product_id", "subscribed_on", "cancelled_on"))
        .where(F.col("user_id").isNotNull())
        .join(per_sub_paid, "subscription_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum(
                F.greatest(F.datediff(F.least(F.coalesce("cancelled_on", snap), snap), "subscribed_on"), F.lit(0))
            ).alias("tenure_days"),
            F.count_distinct("product_id").alias("products"),
            F.sum("paid").alias("paid_revenue"),
        )
    )
    rows = users.select("user_id", F.when(F.col("age").between(1, 120), F.col("age")).cast("double").alias("age")).join(
        held, "user_id", "left"
    ).select(
        "user_id",
        "age",
        F.coalesce("tenure_days", F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        F.coalesce(F.col("paid_revenue").cast("double"), F.lit(0.0)).alias("paid_revenue"),
    )
    rows = materialise(
        rows.withColumns({f"log_{name}": F.log1p(F.greatest(name, F.lit(0.0))) for name in ("tenure_days", "paid_revenue")})
    )
    numeric = ["age_filled", "log_tenure_days", "products", "log_paid_revenue"]
    segmenter = Pipeline(
        stages=[
            Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="median"),
            VectorAssembler(inputCols=numeric, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = segmenter.fit(rows)
    return model.transform(rows).select(
        "user_id", "segment", "age", "tenure_days", F.col("products").cast("int").alias("products"), "paid_revenue"
    )
