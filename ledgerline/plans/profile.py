"""Profile of every column of the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

#: The source tables' columns that may be empty.
OPTIONAL = {
    ("subscriptions", "cancelled_on"),
    ("subscriptions", "next_billing_on"),
    ("billing_transactions", "transacted_on"),
    ("billing_transactions", "method_id"),
}
PROFILED = ("user_accounts", "subscriptions", "billing_transactions", "products", "payment_methods", "tariffs")


def column_profile(table: DataFrame) -> DataFrame:
    """Each column's content -> (column_name, rows, nulls, blanks, distinct_values, min_value, max_value).

    Equal values are counted before they are compared, for all columns in one
    pass over the table. Whole numbers are ordered by value, dates, times and
    text as written.
    """
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
            (F.col(field.name) if isinstance(field.dataType, NumericType) else F.lit(None)).cast("decimal(38,0)").alias("number"),
            F.col(field.name).cast("string").alias("value"),
        )
        for field in table.schema
    ]
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "is_text", "number", "value").count()
    known = F.when(F.col("value").isNotNull(), F.struct("number", "value"))
    return values.groupBy("column_name").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("count")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(known)["value"].alias("min_value"),
        F.max(known)["value"].alias("max_value"),
    )


def column_profile_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of several tables, with their names and whether the source requires a value.

    An empty table's columns are listed with zero rows.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, column, (name, column) not in OPTIONAL) for name, table in tables.items() for column in table.columns]
    listed = spark.createDataFrame(columns, "table_name string, column_name string, required boolean")
    profiles = [column_profile(table).withColumn("table_name", F.lit(name)) for name, table in tables.items()]
    counts = ("rows", "nulls", "blanks", "distinct_values")
    return listed.join(reduce(DataFrame.unionByName, profiles), ["table_name", "column_name"], "left").select(
        *listed.columns, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), "min_value", "max_value"
    )


COLUMNS = {
    "user_accounts": "user_id phone gender age city state",
    "subscriptions": "subscription_id user_code product_id subscribed_on cancelled_on next_billing_on subscription_status",
    "billing_transactions": "transaction_id subscription_id product_id step transacted_on method_id transaction_status recorded_at",
    "products": "product_id product_name product_description created_on",
    "payment_methods": "method_id method_name",
    "tariffs": "product_id step step_label price access_days",
}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {(table, column) not in OPTIONAL}, count(*), count(*) - count({column}), "
    f"count(*) FILTER (typeof({column}) = 'VARCHAR' AND trim(CAST({column} AS VARCHAR)) = ''), count(DISTINCT {column}), "
    f"CAST(min({column}) AS VARCHAR), CAST(max({column}) AS VARCHAR) FROM {table}"
    for table, columns in COLUMNS.items()
    for column in columns.split()
)
