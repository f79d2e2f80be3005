"""Lake writers: landing extracts as tables, CSV exports, partitioned charge
tables, and named views over lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.extracts import scan_extract
from ledgerline.sources.schemas import SOURCE_FOLDERS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def land_extracts(spark: SparkSession, landing_root: str, lake_uri: str, dataset: str, folders=SOURCE_FOLDERS) -> DataFrame:
    """Lands every extract folder as one typed Parquet table under
    ``<lake_uri>/<dataset>/data/<folder>`` -> (table_name, rows_landed).

    Each record is kept, bad fields as NULL, a repeated record as often as it
    occurs. If any target already exists nothing is written and the call
    fails, leaving the lake unchanged (each write also uses Spark's
    ``errorifexists`` mode, so a target appearing meanwhile is refused too).
    The returned counts are read back from the landed tables.
    """
    targets = {folder: f"{lake_uri.rstrip('/')}/{dataset}/data/{folder}" for folder in folders}
    taken = [t for t in targets.values() if path_exists(spark, t)]
    if taken:
        raise FileExistsError(f"PATH_ALREADY_EXISTS: refusing to land over {', '.join(taken)}")
    landed = []
    for folder, target in targets.items():
        scan_extract(spark, f"{landing_root.rstrip('/')}/{folder}", folder).write.mode("errorifexists").parquet(target)
        landed.append(spark.read.parquet(target).agg(F.lit(folder).alias("table_name"), F.count(F.lit(1)).alias("rows_landed")))
    out = landed[0]
    for df in landed[1:]:
        out = out.unionByName(df)
    return out


# The landing job under the name of the inventory's lake-landing step.
land_to_lake = land_extracts


def csv_options(sep: str) -> dict:
    # Spark trims surrounding white space when writing CSV unless told not to;
    # text must come back exactly as it went in. Fields holding the separator
    # or a quote are quoted.
    return {
        "sep": sep,
        "header": True,
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "quote": '"',
        "escape": '"',
    }


def sink_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Writes ``df`` as ``sep``-separated UTF-8 text with a header, replacing
    whatever ``path`` held. Decimals are written with a dot."""
    (
        df.write.mode("overwrite")
        .options(**csv_options(sep))
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns, sep: str = ";") -> DataFrame:
    """Reads a ``sep``-separated export back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**csv_options(sep)).csv(path)


def write_charges_by_month(charges: DataFrame, path: str) -> None:
    """Writes charges partitioned by the month of their business date (NULL
    dates to the NULL partition). Rewriting replaces only the months written;
    other months already in ``path`` stay. ``charges`` must be de-duplicated.

    Rows are range-partitioned by (month, transaction_id) before the write:
    tasks get balanced, contiguous slices, a large month is spread over many
    tasks, and each task writes files for one or two months only.
    """
    with_month = charges.withColumn("month", F.trunc("transacted_on", "month"))
    (
        with_month.repartitionByRange("month", "transaction_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def register_views(tables: dict[str, DataFrame]) -> None:
    """Registers each DataFrame as a session temporary view under its name, so
    users can chain SQL over base tables and results."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
