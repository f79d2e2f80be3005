"""Data quality reports: broken references, unpriced charges, repeated rows,
and validation of raw extract records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import user_key
from ledgerline.functions.dates import DATE_TEXT_PATTERN
from ledgerline.functions.numbers import INTEGER_PATTERN
from ledgerline.operators import unpriced_charges
from ledgerline.operators.pricing import clean_tariffs
from ledgerline.plans.plain_sql import CHARGES, UPDATES, user_key as sql_key
from ledgerline.sources.schemas import LAYOUTS

# A valid price field: digits with one decimal comma or dot.
PRICE_FIELD_PATTERN = r"^[0-9]+[.,][0-9]+\z"


def transactions_without_tariff(charges: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Charges no tariff can price, counted per (product_id, step) ->
    (product_id, step, charges, paid). A NULL product is always unpriced."""
    return unpriced_charges(charges.select("product_id", "step", "transaction_status"), tariffs).groupBy(
        "product_id", "step"
    ).agg(F.count(F.lit(1)).alias("charges"), F.count_if(F.col("transaction_status") == 1).alias("paid"))


def referential_integrity_report(
    charges: DataFrame,
    subscriptions: DataFrame,
    updates: DataFrame,
    users: DataFrame,
    products: DataFrame,
    tariffs: DataFrame,
    methods: DataFrame,
) -> DataFrame:
    """Rows checked and rows pointing at nothing, per implied foreign key ->
    (relation, checked, broken). Inputs must be de-duplicated.

    Each table is read once and reduced to counts per distinct reference;
    charges are then checked against subscriptions, tariffs and methods in
    one pass of left joins (lookups copied to the executors while small,
    subscriptions by shuffle), subscriptions against users and products in
    another, and updates against subscriptions in a third. Each pass ends in
    a single global aggregate, and the counts are unpivoted into one row per
    relation.
    """
    sub_ids = subscriptions.select("subscription_id").distinct().withColumn("_sub", F.lit(True))
    ladder = clean_tariffs(tariffs).select("product_id", "step").withColumn("_tariff", F.lit(True))
    method_ids = methods.select("method_id").distinct().withColumn("_method", F.lit(True))
    product_ids = products.select("product_id").distinct().withColumn("_product", F.lit(True))
    user_ids = users.select("user_id").distinct().withColumn("_user", F.lit(True))

    # Charges are counted per distinct reference first: a subscription billed
    # every day becomes a handful of rows before it meets the subscription keys.
    references = charges.groupBy("subscription_id", "product_id", "step", "method_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    checked_charges = (
        references.join(sub_ids, "subscription_id", "left")
        .join(ladder, ["product_id", "step"], "left")
        .join(method_ids, "method_id", "left")
        .agg(
            F.sum(n).alias("charges"),
            F.sum(F.when(F.col("_sub").isNull(), n).otherwise(0)).alias("no_subscription"),
            F.sum(F.when(F.col("_tariff").isNull(), n).otherwise(0)).alias("no_tariff"),
            F.sum(F.when(F.col("method_id").isNotNull(), n).otherwise(0)).alias("with_method"),
            F.sum(F.when(F.col("method_id").isNotNull() & F.col("_method").isNull(), n).otherwise(0)).alias("no_method"),
        )
    )
    # Subscriptions are counted per (user key, product) for the same reason.
    subscription_refs = subscriptions.groupBy(user_key("user_code").alias("user_id"), "product_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    checked_subs = (
        subscription_refs.join(user_ids, "user_id", "left")
        .join(product_ids, "product_id", "left")
        .agg(
            F.sum(n).alias("subscriptions"),
            F.sum(F.when(F.col("_user").isNull(), n).otherwise(0)).alias("no_user"),
            F.sum(F.when(F.col("_product").isNull(), n).otherwise(0)).alias("no_product"),
        )
    )
    checked_updates = (
        updates.groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(sub_ids, "subscription_id", "left")
        .agg(F.sum(n).alias("updates"), F.sum(F.when(F.col("_sub").isNull(), n).otherwise(0)).alias("no_subscription"))
    )

    def rows(df: DataFrame, triples) -> DataFrame:
        pairs = ", ".join(f"'{name}', CAST(coalesce({checked}, 0) AS BIGINT), CAST(coalesce({broken}, 0) AS BIGINT)" for name, checked, broken in triples)
        return df.selectExpr(f"stack({len(triples)}, {pairs}) AS (relation, checked, broken)")

    return reduce(
        DataFrame.unionByName,
        [
            rows(
                checked_charges,
                [
                    ("transaction_subscription", "charges", "no_subscription"),
                    ("transaction_tariff", "charges", "no_tariff"),
                    ("transaction_method", "with_method", "no_method"),
                ],
            ),
            rows(
                checked_subs,
                [("subscription_user", "subscriptions", "no_user"), ("subscription_product", "subscriptions", "no_product")],
            ),
            rows(checked_updates, [("update_subscription", "updates", "no_subscription")]),
        ],
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Repeated rows and repeated keys of one table ->
    (table_name, rows, distinct_rows, distinct_keys, conflicting_keys).
    The key is the first column; NULLs compare equal to NULLs."""
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"),
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_rows`` for several tables, one row per table name."""
    return reduce(DataFrame.unionByName, [duplicate_rows(df, name) for name, df in tables.items()])


# --- raw extract records -------------------------------------------------

def record_fields(line) -> Column:
    """The ';'-separated fields of an extract line, one trailing carriage return
    dropped; empty trailing fields are kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(line, "\r\\z", ""), ";", -1)


def _valid(kind: str, field: Column) -> Column | None:
    if kind in ("int", "long", "code"):
        return field.rlike(INTEGER_PATTERN)
    if kind in ("date", "stamp_date"):
        return field.rlike(DATE_TEXT_PATTERN)
    if kind == "price":
        return field.rlike(PRICE_FIELD_PATTERN)
    if kind == "label":
        return field != "NULL"
    return None


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def _reason_for(folder: str, fields: Column) -> Column:
    layout = LAYOUTS[folder]
    missing = [fields[i] == "" for i, f in enumerate(layout) if f.required]
    bad = []
    for i, f in enumerate(layout):
        ok = _valid(f.kind, fields[i])
        if ok is not None:
            bad.append((fields[i] != "") & ~ok)
    return (
        F.when(F.size(fields) != len(layout), F.lit("field_count"))
        .when(_any_of(missing), F.lit("missing_required"))
        .when(_any_of(bad), F.lit("bad_value"))
    )


def extract_folder(file_name) -> Column:
    """The source folder of an extract path: its second part
    ('landing/transactions/2025-01-05/batch_000004.csv' -> 'transactions')."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.split(file_name, "/")[1]


def is_record(line_number: str = "line_number", line: str = "line") -> Column:
    """A line that is neither the header (line 1) nor empty."""
    return (F.col(line_number) != 1) & (F.regexp_replace(F.col(line), "\r\\z", "") != "")


def validate_extract_records(lines: DataFrame) -> DataFrame:
    """Every extract record with the reason it is bad, NULL when it is good ->
    (file_name, line_number, line, folder, reason).

    A record must have its folder's field count, no empty required field and,
    in code, numeric, date and price fields, text of the right shape. All rules are
    column expressions evaluated in one pass over the lines.
    """
    # The split is materialised once as a column and every rule reads it.
    records = (
        lines.where(is_record())
        .withColumn("folder", extract_folder("file_name"))
        .withColumn("_fields", record_fields("line"))
    )
    fields = F.col("_fields")
    reason = None
    for folder in LAYOUTS:
        branch = F.col("folder") == folder
        reason = F.when(branch, _reason_for(folder, fields)) if reason is None else reason.when(branch, _reason_for(folder, fields))
    return records.select("file_name", "line_number", "line", "folder", reason.alias("reason"))


def bad_part(validated: DataFrame) -> DataFrame:
    """The bad ones of records from ``validate_extract_records``."""
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_number", "reason", "line")


def good_part(validated: DataFrame) -> DataFrame:
    """The good ones of records from ``validate_extract_records``."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def quarantine_bad_records(lines: DataFrame) -> DataFrame:
    """Bad extract records with their reason -> (file_name, line_number, reason, line)."""
    return bad_part(validate_extract_records(lines))


def good_records(lines: DataFrame) -> DataFrame:
    """Extract records that pass validation -> (file_name, line_number, line, folder)."""
    return good_part(validate_extract_records(lines))


def extract_file_summary(lines: DataFrame) -> DataFrame:
    """Profile of each raw extract file -> (file_name, folder, lines, records,
    bad_records, repeated_records, has_bom, crlf).

    A record repeats when its text equals the line just before it; the
    previous line is found with an equi-join on (file_name, line_number - 1),
    so no file has to be processed by a single task.
    """
    validated = validate_extract_records(lines).select("file_name", "line_number", "line", "reason")
    previous = lines.select(
        "file_name", (F.col("line_number") + 1).alias("line_number"), F.col("line").alias("previous_line")
    )
    repeated = (
        validated.join(previous, ["file_name", "line_number"], "left")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_records"),
            F.count_if(F.col("line") == F.col("previous_line")).alias("repeated_records"),
        )
    )
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(F.when(F.col("line_number") == 1, F.col("line").startswith("\ufeff"))), F.lit(False)).alias("has_bom"),
        F.coalesce(F.min(F.when(F.col("line") != "", F.col("line").endswith("\r"))), F.lit(True)).alias("crlf"),
    )
    out = per_file.join(repeated, "file_name", "left")
    return out.select(
        "file_name",
        extract_folder("file_name").alias("folder"),
        "lines",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        F.coalesce("repeated_records", F.lit(0)).cast("bigint").alias("repeated_records"),
        "has_bom",
        "crlf",
    )


TRANSACTIONS_WITHOUT_TARIFF_SQL = f"""
SELECT c.product_id, c.step, count(*) AS charges, count(*) FILTER (WHERE c.transaction_status = 1) AS paid
FROM {CHARGES} c
WHERE NOT EXISTS (SELECT 1 FROM tariffs t WHERE t.product_id = c.product_id AND t.step = c.step)
GROUP BY 1, 2
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
SELECT 'transaction_subscription' AS relation, count(*) AS checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = c.subscription_id)) AS broken
FROM {CHARGES} c
UNION ALL
SELECT 'transaction_tariff', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tariffs t WHERE t.product_id = c.product_id AND t.step = c.step))
FROM {CHARGES} c
UNION ALL
SELECT 'transaction_method', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM payment_methods m WHERE m.method_id = c.method_id))
FROM {CHARGES} c WHERE c.method_id IS NOT NULL
UNION ALL
SELECT 'subscription_user', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = {sql_key('s.user_code')}))
FROM subscriptions s
UNION ALL
SELECT 'subscription_product', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id))
FROM subscriptions s
UNION ALL
SELECT 'update_subscription', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = x.subscription_id))
FROM {UPDATES} x
"""


def _duplicate_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) >= 2)) AS conflicting_keys
"""


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    _duplicate_sql(t, k)
    for t, k in (("user_accounts", "user_id"), ("billing_transactions", "transaction_id"), ("subscription_updates", "update_id"))
)
