"""A join for tables in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 8


def dealt(rows: DataFrame, lots: int | None, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, dealt to ``lots`` tasks; as they are if it is None.

    Spark joins small shuffle partitions up to a size in compressed bytes, which can be millions of narrow rows
    for a task to sort or to hash. A number that grows with the table keeps them few. No key may hold a large
    share of the rows.
    """
    return rows if lots is None else rows.repartition(lots, *keys)


def spread_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str, how: str = "inner", slices: int = SLICES
) -> DataFrame:
    """``rows`` joined to ``lookup`` on ``keys``, with each key's rows dealt to ``slices`` tasks.

    The slice of a row comes from a hash of ``spread_by`` (best a unique
    column), so a recomputed task deals its rows the same way again. The
    smaller ``lookup`` is repeated once per slice. Spark doesn't count these
    repeats when it estimates the lookup's size, so it is told to merge both
    sides instead of sending the lookup whole to every executor. ``how`` is
    inner, left, left_semi or left_anti: joins that never return a lookup row
    by itself.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return lookup rows once per slice")
    every_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint")))
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(slices).cast("bigint")))
    repeated = lookup.withColumn("_slice", every_slice).hint("merge")
    return dealt.join(repeated, [*keys, "_slice"], how).drop("_slice")
