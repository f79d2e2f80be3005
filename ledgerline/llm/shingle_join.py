"""Exact n-gram Jaccard join of documents over a prefix tree.

Documents with equal shingle sets form one class. A class that holds more
shingles of its own than a similar partner could lack is out, which leaves
the few documents that share most of their text. Their sets are ordered from
rare to frequent shingles; similar sets share a shingle among the first ones,
so each set is compared with those that share one of them. Inside a candidate group the sets
form a prefix tree in frequent-first order: all queries walk it together, the
overlap of a path is computed once for every set below it, and a subtree is
left when its remaining lengths cannot reach the needed overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import staged
from ledgerline.llm.words import WordFingerprints, mixed, shingles

WIDTH = 5
PERCENT = 80
BLOCK_SETS = 1000
BLOCK_SHINGLES = 400_000
FRAME_SHINGLES = 500_000
MEMBERS = "set_key long, n_shingles long, shingle long"
#: Shingles below this fingerprint are counted over all documents to rule out classes early.
COUNTED_BELOW = np.uint64(int(0.28 * 2**64))


def least_overlap(percent: int) -> Column:
    """Smallest overlap with which a set of ``n_shingles`` members can reach the similarity."""
    return F.expr(f"({percent} * n_shingles + 99) div 100")


def _shingle_sets(texts: pd.Series, width: int, fingerprints: WordFingerprints) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingles(fingerprints.of((text or "").encode().lower().split()), width)


def _set_key(members: np.ndarray) -> int:
    """Fingerprint of a whole set, independent of anything but its members."""
    return int(mixed(mixed(members) * np.uint64(2 * len(members) + 1)).sum().astype(np.int64)) if len(members) else 0


def _describe(width: int):
    """One row per document: size and fingerprint of its shingle set."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fingerprints = WordFingerprints()
        for batch in batches:
            sets = [(len(s), _set_key(s)) for s in _shingle_sets(batch.text, width, fingerprints)]
            out = pd.DataFrame(sets, columns=["n_shingles", "set_key"])
            yield out.assign(doc_id=batch.doc_id.to_numpy())

    return describe


def _counted_members(width: int):
    """One row per document and shingle whose fingerprint is below the limit."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fingerprints = WordFingerprints()
        for batch in batches:
            sets = ((_set_key(one), one) for one in _shingle_sets(batch.text, width, fingerprints))
            yield from _member_rows((key, len(one), one[: np.searchsorted(one, COUNTED_BELOW)]) for key, one in sets)

    return members


def _all_members(width: int):
    """One row per shingle of each document whose set is the wanted one."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fingerprints = WordFingerprints()
        for batch in batches:
            sets = zip(batch.set_key, _shingle_sets(batch.text, width, fingerprints), strict=True)
            yield from _member_rows((key, len(one), one) for key, one in sets if key == _set_key(one))

    return members


def _member_rows(sets: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Rows of (set_key, n_shingles, shingle) in frames of bounded size."""
    held: list[tuple[int, int, np.ndarray]] = []

    def frame() -> pd.DataFrame:
        sizes = [len(part) for _, _, part in held]
        return pd.DataFrame(
            {
                "set_key": np.repeat(np.array([key for key, _, _ in held], np.int64), sizes),
                "n_shingles": np.repeat(np.array([n for _, n, _ in held], np.int64), sizes),
                "shingle": np.concatenate([part for _, _, part in held]).view(np.int64),
            }
        )

    total = 0
    for one in sets:
        held.append(one)
        total += len(one[2])
        if total > FRAME_SHINGLES:
            yield frame()
            held, total = [], 0
    if held:
        yield frame()


class Postings:
    """For each member number, the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], top: int):
        members = np.concatenate(sets)
        self.sets = len(sets)
        self.holders = np.repeat(np.arange(self.sets), [len(s) for s in sets])[np.argsort(members, kind="stable")]
        self.ends = np.cumsum(np.bincount(members, minlength=top))

    def overlap(self, members: np.ndarray) -> np.ndarray:
        """How many of these members each set holds."""
        ends = self.ends[members]
        sizes = ends - np.where(members > 0, self.ends[members - 1], 0)
        places = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return np.bincount(self.holders[places], minlength=self.sets)


def tree_links(
    tree: list[np.ndarray], tree_sizes: np.ndarray, queries: list[np.ndarray], query_sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """(member of the tree, queries similar to it) by one walk over the prefix tree for all queries.

    Sets are sequences of small numbers in one global order. Sorting them lays
    the tree out as nested ranges; sizes are those of the complete sets, of
    which the sequences may leave out members that no other set holds.
    """
    postings = Postings(queries, 1 + max(int(s.max(initial=0)) for s in (*tree, *queries)))
    order = sorted(range(len(tree)), key=lambda k: tree[k].tolist())
    stack = [(0, len(order), 0, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
    while stack:
        low, high, depth, alive, overlap = stack.pop()
        first, last = tree[order[low]], tree[order[high - 1]]
        shared = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:shared] != last[depth:shared])
        end = depth + int(differs[0]) if len(differs) else shared
        if end > depth:
            overlap = overlap + postings.overlap(first[depth:end])[alive]
        below = order[low:high]
        smallest, longest = tree_sizes[below].min(), max(len(tree[k]) for k in below)
        needed = (percent * (smallest + query_sizes[alive]) + 99 + percent) // (100 + percent)
        near = overlap + longest - end >= needed
        alive, overlap = alive[near], overlap[near]
        if not len(alive):
            continue
        while low < high and len(tree[order[low]]) == end:
            union = tree_sizes[order[low]] + query_sizes[alive] - overlap
            yield order[low], alive[100 * overlap >= percent * union]
            low += 1
        while low < high:
            branch, stop = tree[order[low]][end], low + 1
            while stop < high and tree[order[stop]][end] == branch:
                stop += 1
            stack.append((low, stop, end, alive, overlap))
            low = stop


def _join_blocks(percent: int):
    """Links inside one block or between two blocks of a candidate group, without those that others imply."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        numbers = np.unique(np.concatenate(rows.members.to_list()), return_inverse=True)[1]
        rows["members"] = np.split(numbers, np.cumsum(rows.members.map(len))[:-1])
        sides = [rows[rows.block == rows[side].iloc[0]] for side in ("low", "high")]
        names = np.concatenate([side.set_key for side in sides])
        group = np.unique(names, return_inverse=True)[1]
        sets = [part for side in sides for part in (side.members.to_list(), side.n_shingles.to_numpy())]
        links = []
        for member, similar in tree_links(*sets, percent):
            similar = similar + len(sides[0])
            joined, where = np.unique(group[similar], return_index=True)
            for other, place in zip(joined, where, strict=True):
                if other != group[member]:
                    links.append((names[member], names[similar[place]]))
            group[np.isin(group, joined)] = group[member]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return join


def candidate_groups(ordered: DataFrame, percent: int) -> DataFrame:
    """(set_key, component): groups such that any two similar sets share at least one.

    ``ordered`` holds each set's shingles from rare to frequent. Similar sets
    share one of their first shingles, and every shingle sends its holders to
    the group of the smallest of them. A group is thus one set and those that
    share a rare shingle with it; chains of such sets are not united.
    """
    n_first = F.size("ordered") - least_overlap(percent).cast("int") + 1
    first = ordered.select("set_key", F.explode(F.slice("ordered", F.lit(1), n_first)).alias("shingle"))
    centres = first.groupBy("shingle").agg(F.min("set_key").alias("component"), F.count("*").alias("n")).where("n > 1")
    return first.join(centres, "shingle").select("set_key", "component").distinct()


def _similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets, from (set_key, n_shingles, shingle) rows."""
    ordered = staged(
        sets.withColumn("holders", F.count("*").over(Window.partitionBy("shingle")))
        .where("holders > 1")
        .groupBy("set_key", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ordered"))
        .select("set_key", "n_shingles", F.array_distinct("ordered.shingle").alias("ordered"))
        .where(F.size("ordered") >= least_overlap(percent)),
        "ordered-sets",
    )
    members = ordered.join(candidate_groups(ordered, percent), "set_key")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("ordered")) / BLOCK_SHINGLES)).alias("blocks")
    )
    return (
        members.join(blocks, "component")
        .select(
            "component",
            "set_key",
            "n_shingles",
            F.reverse("ordered").alias("members"),
            F.expr("pmod(xxhash64(set_key), blocks)").alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
        )
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .drop("other")
        .groupBy("component", "low", "high")
        .applyInPandas(_join_blocks(percent), "a long, b long")
    )


def jaccard_components(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when 100 * shared >= percent * united distinct
    ``width``-word shingles of their whole texts, A-Z lower-cased. A text with
    fewer words counts as one shingle; null and blank texts have none and link
    with nothing. ``component_id`` is the smallest doc_id reachable by links,
    the document's own without any. Rows without a doc_id join no component.
    """
    texts = documents.select("doc_id", "text")
    described = staged(
        texts.mapInPandas(_describe(width), "n_shingles long, set_key long, doc_id long"), "shingle-sets"
    )
    classes = (
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    own = (
        texts.mapInPandas(_counted_members(width), MEMBERS)
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
        .where("set_key = last")
        .groupBy("set_key")
        .agg(F.count("*").alias("own"))
    )
    likely = classes.join(own, "set_key", "left").where(
        F.coalesce("own", F.lit(0)) <= F.col("n_shingles") - least_overlap(percent)
    )
    # Texts and the list of likely sets both grow with the corpus: always a shuffled join.
    sets = texts.join(likely.select("doc_id", "set_key").hint("merge"), "doc_id").mapInPandas(
        _all_members(width), MEMBERS
    )
    components = connected_components(_similar_sets(sets, percent)).withColumnRenamed("node", "set_key")
    grouped = described.join(components, "set_key", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"),
    )


def document_components(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Similar-text components of the whole ``documents`` table."""
    return jaccard_components(spark.read.parquet(f"{lake_folder}/documents.parquet"))


def keep_one_per_component(documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones, columns unchanged.

    That with the smallest doc_id stays; one without any comes last. Documents
    are told apart by id and text, so a different text under the id of a copy
    stays. Of rows that repeat both, one stays. Null and blank texts are
    similar to nothing and all stay.
    """
    row_key = F.xxhash64(documents["doc_id"], documents["text"])
    names = documents.select(row_key.alias("row_key"), F.col("doc_id").alias("name")).distinct()
    found = jaccard_components(documents.select(row_key.alias("doc_id"), "text")).where("n_shingles > 0")
    members = staged(
        found.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("n")).join(names, "row_key"),
        "similar-documents",
    )
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("name").isNull(), "name", "row_key")).getField("row_key").alias("first_key")
    )
    stays = F.col("row_key") == F.col("first_key")
    judged = members.join(first, members["row_key"] == first["first_key"], "left")
    # Tables of their own, so that Spark knows their sizes and moves no texts where they are small.
    others = staged(judged.where(F.col("first_key").isNull() | (F.col("n") > 1)).select("row_key"), "not-kept-whole")
    repeated = staged(judged.where(stays & (F.col("n") > 1)).select("row_key"), "repeated-rows")
    once = documents.join(others, row_key == others["row_key"], "left_anti")
    one_of_repeated = documents.join(repeated, row_key == repeated["row_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionAll(one_of_repeated)
