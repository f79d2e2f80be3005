"""Fixed-schema scans of the raw ';'-separated extract files.

Files are read with Spark's CSV reader, every field as text, with quoting
turned off (fields split on ';' only, so commas and quotes stay inside
names). The text is then typed by the library's own expressions, so the rules
are exact and do not depend on reader leniency: a trailing carriage return is
not data, empty, missing or unparsable fields become NULL, extra fields are
ignored, and dates accept yyyy-MM-dd with an optional time part. The reader
skips each file's header line and empty lines, and splits large files across
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions import date_text, decimal_comma, integer_text, long_text
from ledgerline.functions.dates import stamp_date
from ledgerline.sources.schemas import LAYOUTS, Field


def text_schema(folder: str) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in LAYOUTS[folder]])


def _typed(field: Field) -> Column:
    # The last field of a CRLF line may still carry the carriage return.
    text = F.regexp_replace(F.col(field.name), "\r\\z", "")
    text = F.when(text != "", text)
    if field.kind == "long":
        return long_text(text).alias(field.name)
    if field.kind == "int":
        return integer_text(text).alias(field.name)
    if field.kind == "date":
        return date_text(text).alias(field.name)
    if field.kind == "stamp_date":
        return stamp_date(text).alias(field.name)
    if field.kind == "price":
        return decimal_comma(text).alias(field.name)
    return text.alias(field.name)


def read_extract_text(
    spark: SparkSession, path: str, folder: str, glob: str = "*.csv", recursive: bool = True
) -> DataFrame:
    """Every record of the extract files of one source under ``path`` (with its
    sub-folders if ``recursive``), all fields as text, plus ``source_path``."""
    return (
        spark.read.schema(text_schema(folder))
        .options(
            sep=";",
            header=True,
            quote="",
            encoding="UTF-8",
            mode="PERMISSIVE",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            recursiveFileLookup=recursive,
            pathGlobFilter=glob,
        )
        .csv(path)
        .withColumn("source_path", F.col("_metadata.file_path"))
    )


def type_extract(text: DataFrame, folder: str) -> DataFrame:
    """Types the text fields of an extract scan with the source's layout."""
    return text.select(*[_typed(f) for f in LAYOUTS[folder]], "source_path")


def scan_extract(spark: SparkSession, path: str, folder: str, glob: str = "*.csv") -> DataFrame:
    """Typed scan of the extract files of ``folder`` under ``path``."""
    return type_extract(read_extract_text(spark, path, folder, glob), folder).drop("source_path")


def scan_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Subscriptions: 7 fields, three of them dates; user_code and status kept as text."""
    return scan_extract(spark, path, "subscriptions")


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Charges: 7 fields, with an optional date and method."""
    return scan_extract(spark, path, "transactions")


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """Users: 6 fields, the phone kept as text."""
    return scan_extract(spark, path, "users")


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """Product catalogue: launch dates written as timestamps become dates."""
    return scan_extract(spark, path, "products")


def scan_payment_methods(spark: SparkSession, path: str) -> DataFrame:
    """The two-column payment method lookup."""
    return scan_extract(spark, path, "payment_methods")


def scan_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """The price ladder, with comma-decimal prices converted to exact numbers."""
    return scan_extract(spark, path, "tariffs")


def scan_transaction_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every transaction batch file under ``path``, each record tagged with its
    file's base name -> (source_file, transaction fields...)."""
    typed = type_extract(read_extract_text(spark, path, "transactions"), "transactions")
    return typed.select(
        F.element_at(F.split("source_path", "/"), -1).alias("source_file"),
        *[f.name for f in LAYOUTS["transactions"]],
    )


def scan_directory(
    spark: SparkSession, root: str, table: str, glob: str = "*.csv", recursive: bool = True
) -> DataFrame:
    """Every extract file of ``table`` matching ``glob`` in ``root`` and, if
    ``recursive``, its sub-folders, typed, with each record tagged by its
    file's base name (``file_name``)."""
    typed = type_extract(read_extract_text(spark, root, table, glob, recursive), table)
    return typed.withColumn("file_name", F.element_at(F.split("source_path", "/"), -1)).drop("source_path")


def _as_source_text(field: Field) -> Column:
    value = F.col(field.name)
    if field.kind == "price":
        return F.translate(value.cast("string"), ".", ",")
    if field.kind == "stamp_date":
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSS")
    if field.kind == "date":
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def write_extract(df: DataFrame, path: str, folder: str) -> None:
    """Writes ``df`` (columns named as the library names them) in the source
    dialect of ``folder``: ';'-separated UTF-8 text, the source header names,
    comma decimals, launch dates as timestamps, NULL as an empty field. No
    quoting, so text must not contain ';'. Replaces earlier output."""
    layout = LAYOUTS[folder]
    (
        df.select(*[_as_source_text(f).alias(f.source) for f in layout])
        .write.mode("overwrite")
        .options(
            sep=";",
            header=True,
            encoding="UTF-8",
            quote="",
            nullValue="",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )


SCANNERS = {
    "users": scan_users,
    "subscriptions": scan_subscriptions,
    "transactions": scan_transactions,
    "products": scan_products,
    "payment_methods": scan_payment_methods,
    "tariffs": scan_tariffs,
}
