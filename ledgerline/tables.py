"""Access to the lake tables a report reads.

A lake folder holds one Parquet table per name (``<root>/<name>.parquet``).
``LakeTables`` reads them lazily and offers the de-duplicated views most
reports start from. Tables that receive redeliveries (charges, the change
feed, user accounts) guarantee that rows sharing their key are exact copies,
so de-duplicating on the key alone is exact and lets Spark prune every column
a report does not use before the shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.spread import dealt
from ledgerline.workspace import lots_of

TABLE_NAMES = (
    "products",
    "payment_methods",
    "tariffs",
    "user_accounts",
    "subscriptions",
    "billing_transactions",
    "subscription_updates",
    "extract_lines",
)


class LakeTables:
    """Lazy readers for the billing tables stored under ``root``.

    ``charges_distinct=True`` declares that the stored charge table already
    holds one row per transaction_id (for example the output of the
    de-duplicating stream or of the incremental load); reports then read it
    as is and skip the de-duplication shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, charges_distinct: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.charges_distinct = charges_distinct

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # Raw tables, exactly as stored.
    def products(self) -> DataFrame:
        return self.read("products")

    def payment_methods(self) -> DataFrame:
        return self.read("payment_methods")

    def tariffs(self) -> DataFrame:
        return self.read("tariffs")

    def user_accounts(self) -> DataFrame:
        return self.read("user_accounts")

    def subscriptions(self) -> DataFrame:
        return self.read("subscriptions")

    def billing_transactions(self) -> DataFrame:
        return self.read("billing_transactions")

    def subscription_updates(self) -> DataFrame:
        return self.read("subscription_updates")

    def extract_lines(self) -> DataFrame:
        return self.read("extract_lines")

    def register_views(self) -> None:
        """Registers every table present under its own name, plus the
        de-duplicated ``charges``, ``users`` and ``updates``, as session views
        for Spark SQL."""
        views = {
            "charges": self.charges,
            "users": self.users,
            "updates": self.updates,
        }
        # A lake folder need not hold every table; absent ones are skipped.
        for name in TABLE_NAMES:
            path_missing(lambda: self.read(name).createOrReplaceTempView(name))
        for name, make in views.items():
            path_missing(lambda: make().createOrReplaceTempView(name))

    # De-duplicated views.
    def charges(self, where=None) -> DataFrame:
        """Charges with redeliveries removed: one row per transaction_id.

        ``where`` (a Column) is applied before the de-duplication. Copies are
        identical rows, so filtering first gives the same rows, while the
        filter reaches the Parquet scan and fewer rows are shuffled.
        """
        raw = self.billing_transactions()
        rows = raw if where is None else raw.where(where)
        return rows if self.charges_distinct else distinct_charges(rows, self.charge_lots())

    def charge_lots(self) -> int | None:
        """How many tasks should share the charges (see ``lots_of``)."""
        return lots_of(self.spark, self.path("billing_transactions"))

    def users(self) -> DataFrame:
        """User accounts with exact copies removed: one row per user_id."""
        return distinct_users(self.user_accounts())

    def updates(self) -> DataFrame:
        """Change feed with redeliveries removed: one row per update_id."""
        return distinct_updates(self.subscription_updates())


def distinct_charges(transactions: DataFrame, lots: int | None = None) -> DataFrame:
    """One row per transaction_id. Hardly any charge is a copy, so with ``lots`` the rows are dealt out first:
    a task that reads a file would only fill its memory with them."""
    return dealt(transactions, lots, "transaction_id").dropDuplicates(["transaction_id"])


def distinct_users(users: DataFrame) -> DataFrame:
    return users.dropDuplicates(["user_id"])


def distinct_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


def path_missing(action) -> bool:
    """Runs ``action``; returns True when it failed only because a path does
    not exist, re-raising any other error."""
    try:
        action()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return True
    return False
