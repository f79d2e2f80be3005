"""Mixing documents to target weights by iterative proportional fitting.

Token totals per (source, language, topic) cell are raked: scaled in turn so
that each margin meets its target shares, until all do. A cell's calibrated
share over its observed one is the number of copies wanted of its documents:
below one they are drawn with that chance, above one they all stay and repeat.
So the expected mix has the target margins and as many tokens as the corpus,
however small the most wanted cell is.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

MARGINS = ("source", "lang", "topic")
#: Shares are raised to this power before they are scaled to one: below 1 it lifts small categories.
TEMPERING = 0.9
TOLERANCE = 1e-6
SWEEPS_PER_PLAN = 4
MAX_PLANS = 12
SEED = 20_240_229


def text_topic(text: Column) -> Column:
    """A coarse topic from tell-tale content, for corpora without topic labels."""
    return (
        F.when(text.contains("License") | text.contains("Copyright"), "software")
        .when(text.contains(" | ") | text.contains("\t"), "tables")
        .when(text.contains("@") | text.contains("://"), "contacts")
        .otherwise("prose")
    )


def _described(documents: DataFrame) -> DataFrame:
    """Each document as a struct beside its margins (null: their own empty category) and number of words."""
    return documents.select(
        F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(text_topic(F.col("text")), F.lit("")).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64("doc_id", "text", F.lit(SEED)).alias("draw"),
    )


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPERING) -> DataFrame:
    """(margin, target) with each category's token share raised to ``power`` and scaled to one."""
    totals = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    whole = totals.agg(F.sum("part")).first()[0]
    return totals.select(margin, F.try_divide("part", F.lit(whole).cast("double")).alias("target"))


def raked(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Cells with a ``weight`` whose sums over each margin meet its (category, target) shares.

    ``cells`` has one row per combination with its ``tokens``. Cells without
    tokens or target get no weight. If targets contradict each other, the
    weights of the last sweep are returned, with a warning that names the gap.
    """
    state = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for margin, shares in targets.items():
        state = state.join(shares.withColumnRenamed("target", f"{margin}_target"), margin)
    state = staged(state, "cells")
    for _ in range(MAX_PLANS):
        for _ in range(SWEEPS_PER_PLAN):
            for margin in targets:
                total = F.sum("weight").over(Window.partitionBy(margin))
                state = state.withColumn("weight", F.col("weight") * F.col(f"{margin}_target") / total)
        state = staged(state, "cells")
        gaps = [
            state.groupBy(margin).agg(F.abs(F.sum("weight") - F.first(f"{margin}_target")).alias("gap"))
            .agg(F.max("gap").alias("gap"))
            for margin in targets
        ]
        worst = gaps[0]
        for gap in gaps[1:]:
            worst = worst.unionByName(gap)
        left = worst.agg(F.max("gap")).first()[0] or 0
        if left <= TOLERANCE:
            break
    else:
        warnings.warn(f"The targets can't all be met: a share is off by {left:.2g}", stacklevel=2)
    return state.drop(*(f"{margin}_target" for margin in targets))


def _drawn(documents: DataFrame, targets: Mapping[str, DataFrame] | None) -> DataFrame:
    """Documents with the factor wanted of them, the chance to be kept and the copies drawn.

    Only the small table of cells is joined to the documents, whose texts stay
    where they are read.
    """
    described = _described(documents)
    cells = staged(described.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = targets or {margin: tempered_targets(cells, margin) for margin in MARGINS}
    whole = cells.agg(F.sum("tokens")).first()[0]
    factor = F.col("weight") * F.lit(whole).cast("double") / F.col("tokens")
    factors = staged(raked(cells, targets).select(*MARGINS, factor.alias("factor")), "factors")
    wanted = F.when(F.col("tokens") > 0, F.coalesce("factor", F.lit(0.0))).otherwise(0.0)
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    return (
        described.join(factors, [*MARGINS], "left")
        .withColumn("probability", F.least(wanted, F.lit(1.0)))
        .withColumn("copies", F.ceil(wanted - uniform).cast("int"))
    )


def mixing_plan(documents: DataFrame, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, weight, probability, kept, copies) for every document.

    ``targets`` gives (category, target) shares per margin; by default each
    margin's own shares, tempered. ``weight`` is the factor on a document's
    tokens that gives the target mix, ``probability`` the chance to be kept: the
    same, but at most 1. ``copies``, the weight rounded up or down at random, is
    drawn from a hash of the document, so a repeated run keeps the same ones.
    Documents without words are not kept.
    """
    return _drawn(documents, targets).select(
        "document.doc_id",
        *MARGINS,
        "tokens",
        F.coalesce("factor", F.lit(0.0)).alias("weight"),
        "probability",
        (F.col("copies") > 0).alias("kept"),
        "copies",
    )


def mix_documents(documents: DataFrame, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The documents drawn for the target mix, each as often as the mix needs it, columns unchanged."""
    drawn = _drawn(documents, targets)
    return drawn.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def document_mix(spark: SparkSession, lake_folder: str) -> DataFrame:
    """The mixing plan of the whole ``documents`` table."""
    return mixing_plan(spark.read.parquet(f"{lake_folder}/documents.parquet"))
