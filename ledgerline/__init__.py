"""ledgerline: subscription and billing analytics on Apache Spark.

The package turns raw ';'-separated extracts of users, subscriptions, tariffs,
payment methods and charges into lake tables, and answers questions about
them as lazy Spark DataFrames:

* ``ledgerline.functions`` - column expressions that clean keys, prices, dates
  and place names (all JVM-side, no Python UDFs).
* ``ledgerline.sources`` - fixed-schema scans of the raw extracts and lake
  writers.
* ``ledgerline.operators`` - relational building blocks shared by reports:
  de-duplication, pricing, subscriber joins, shares, top-k.
* ``ledgerline.plans`` - the reports themselves, one module per subject.
* ``ledgerline.streaming`` - Structured Streaming versions of the loaders and
  running totals.
* ``ledgerline.runs`` - one entry point per report that reads the tables of a
  lake folder and returns the report.
"""

__version__ = "0.1.0"
