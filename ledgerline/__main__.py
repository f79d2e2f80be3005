"""Command line: run one report over a lake folder.

    python -m ledgerline --list
    python -m ledgerline revenue_by_product /lake/billing --output /lake/reports/revenue_by_product
    python -m ledgerline active_by_region /lake/billing --show 20

Without ``--output`` the report is shown on the console. The Spark session
comes from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline import runs


def available_reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a billing report over a lake folder.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for every billing table")
    parser.add_argument("--output", help="write the report here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"], help="output format")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)

    reports = available_reports()
    if args.list:
        for name, fn in sorted(reports.items()):
            doc = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name}\t{doc}")
        return 0
    if not args.report or not args.tables:
        parser.error("a report name and a tables folder are required")
    if args.report not in reports:
        parser.error(f"unknown report {args.report!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerline-{args.report}").config("spark.ui.enabled", "false").getOrCreate()
    df = reports[args.report](spark, args.tables)
    if args.output:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.options(sep=";", header=True)
        writer.format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
