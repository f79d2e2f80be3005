"""A small hand-made set of tables with known answers (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

D = dt.date


def small_tables(spark: SparkSession) -> dict:
    users = spark.createDataFrame(
        [(1, "Alfa", "N"), (2, "Alfa", "S"), (3, "Beta", "S"), (4, "Beta", "S"), (5, None, "S"), (5, None, "S")],
        "user_id bigint, city string, state string",
    )
    tariffs = spark.createDataFrame(
        [(1, 1, "10,00", 30), (1, 2, "2,5", 14), (2, 1, "10.00", 30), (3, 1, "1,25", 30)],
        "product_id int, step int, price string, access_days int",
    ).selectExpr("product_id", "step", "'plan' AS step_label", "price", "access_days")
    methods = spark.createDataFrame([(1, "card"), (2, "wallet")], "method_id int, method_name string")
    subs = spark.createDataFrame(
        [
            (10, "1", 1, D(2024, 1, 1), None),
            (11, "1", 1, D(2023, 1, 1), D(2024, 2, 1)),
            (12, "2", 1, D(2024, 1, 1), None),
            (13, "2", 2, D(2024, 1, 1), D(2999, 1, 1)),
            (14, "003", 2, D(2024, 1, 1), None),
            (15, "5", 3, D(2024, 1, 1), None),
            (16, "99", 2, D(2024, 1, 1), None),
        ],
        "subscription_id bigint, user_code string, product_id int, subscribed_on date, cancelled_on date",
    ).selectExpr("*", "CAST(NULL AS DATE) AS next_billing_on", "'ACTIVE' AS subscription_status")
    charges = spark.createDataFrame(
        [
            (100, 10, 1, 1, D(2024, 1, 5), 1, 1),
            (101, 10, 1, 2, D(2024, 1, 20), 2, 0),
            (102, 12, 1, 2, D(2024, 2, 3), 1, 1),
            (103, 13, 2, 1, D(2024, 1, 9), None, 1),
            (104, 14, 2, 2, None, 2, 1),
            (105, 16, 2, 1, D(2024, 2, 11), 9, 1),
        ],
        "transaction_id bigint, subscription_id bigint, product_id int, step int, transacted_on date, "
        "method_id int, transaction_status int",
    )
    return {"users": users.dropDuplicates(["user_id"]), "tariffs": tariffs, "methods": methods, "subs": subs, "charges": charges}
