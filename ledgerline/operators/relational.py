"""Thin, reusable relational steps: counts, sums, shares, sorts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Money totals: a sum of decimal(12,2) prices, kept at the width of a single
# sum even when partial sums are added up again.
MONEY = "decimal(22,2)"


def money(column) -> Column:
    """A money total as decimal(22,2)."""
    column = F.col(column) if isinstance(column, str) else column
    return column.cast(MONEY)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group of its own and groups with no
    rows are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_non_null(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One-row global count of the non-NULL values of ``column`` (0 on empty input)."""
    return df.agg(F.count(column).alias(name or f"count_{column}"))


def distinct_of(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Grouped sum of ``value``; applied to its own output it rolls up to a
    coarser grain."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def window_share(
    df: DataFrame,
    partition: Sequence[str],
    value: str,
    name: str = "share",
    blank_when_null: Sequence[str] | None = None,
) -> DataFrame:
    """Each row's ``value`` divided by the total of its group, keeping every row.

    Meant for already aggregated input (a handful of rows per group): the
    window moves whole groups into single tasks. The share is NULL when any
    column of ``blank_when_null`` (default: every partition key) is NULL.
    """
    w = Window.partitionBy(*partition)
    share = F.try_divide(F.col(value).cast("double"), F.sum(value).over(w).cast("double"))
    blank = None
    for key in partition if blank_when_null is None else blank_when_null:
        cond = F.col(key).isNull()
        blank = cond if blank is None else (blank | cond)
    if blank is not None:
        share = F.when(~blank, share)
    return df.withColumn(name, share)


def sort_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort, NULLs first (range-partitioned by Spark)."""
    return df.orderBy(*keys)


def sort_lookup_sized(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort of a result whose size is bounded by the lookups (a row
    per product, ladder step or payment method): the few rows are gathered
    into one partition and sorted there, skipping the sampling job of a
    range-partitioned sort. Unbounded results use ``sort_report``."""
    return df.repartition(1).sortWithinPartitions(*keys)


def top_k(
    df: DataFrame,
    by: str,
    tiebreak: Sequence[str] = (),
    k: int = 1,
    descending: bool = True,
) -> DataFrame:
    """The ``k`` highest (or lowest) rows by ``by``; ties go to the lowest
    ``tiebreak`` values. Planned as a bounded top-k, never a full sort."""
    order = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_first()
    return df.orderBy(order, *[F.col(c).asc() for c in tiebreak]).limit(k)
