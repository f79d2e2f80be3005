"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a code of concatenated random-hyperplane bits and
sorts all vectors by it, so vectors at a small angle tend to stand close
together. Only a bounded window of neighbours is compared, in as many passes
as the number of vectors calls for. Verified pairs of
all passes are united into components, and inside a component, links are then
counted exactly, block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import staged

THRESHOLD = 0.9
#: Share of the pairs just at the threshold that the passes are to find.
RECALL = 0.999
FEWEST_PASSES = 16
WINDOW = 64
BLOCK = 1024
PARTITION_ROWS = 16_384
SORT_KEY = ["pass_no", "size", "code", "id"]


def passes_needed(rows: int, window: int, threshold: float, recall: float = RECALL) -> int:
    """Passes after which a pair at the threshold has met with probability ``recall``.

    Two vectors meet when they share the leading bits that narrow all rows
    down to one window; each bit agrees with a chance given by their angle.
    """
    agree = 1 - math.acos(threshold) / math.pi
    meet = min(agree ** max(math.log2(max(rows, 1) / window), 0), 0.99)
    return max(FEWEST_PASSES, math.ceil(math.log(1 - recall) / math.log1p(-meet)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and small values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(packed: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(-1, size)


def _coded(passes: int):
    """Emit each vector once per pass with that pass's 63-bit code."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch.vector.map(len)):
                if size not in planes:
                    rng = np.random.default_rng(size)
                    planes[size] = [rng.standard_normal((size, 63)) for _ in range(passes)]
                units = _unit(np.stack(rows.vector.to_list()).astype(np.float64))
                packed = [unit.tobytes() for unit in units]
                for k, plane in enumerate(planes[size]):
                    codes = ((units @ plane) > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                    yield pd.DataFrame(
                        {"pass_no": k, "size": size, "code": codes, "id": rows.id.to_numpy(), "vector": packed}
                    )

    return code


def _window_pairs(ids: np.ndarray, units: np.ndarray, fresh: int, window: int, threshold: float) -> pd.DataFrame:
    """Links between each row from ``fresh`` on and the ``window`` rows before it.

    A row's link to b is left out when its farthest linked row a also links to
    b: the three are connected without it, so a group of copies costs one link
    per row.
    """
    n = len(ids)
    linked = np.zeros((n, window + 1), bool)
    for low in range(0, n, 512):
        high, base = min(n, low + 512), max(0, low - window)
        close = units[low:high] @ units[base:high].T >= threshold
        rows = np.arange(low, high)[:, None]
        before = rows - np.arange(window + 1)
        linked[low:high] = (before >= base) & close[rows - low, np.maximum(before - base, 0)]
    linked[:, 0] = False
    row, back = np.nonzero(linked)
    farthest = window - np.argmax(linked[:, ::-1], axis=1)
    implied = linked[row - back, farthest[row] - back]
    keep = ~implied & (row >= fresh)
    return pd.DataFrame({"a": ids[row[keep]], "b": ids[(row - back)[keep]]})


def _compare_sorted(window: int, threshold: float):
    """Compare neighbours inside a sorted partition; hand its first and last rows on to be compared across the seam."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seam = TaskContext.get().partitionId()
        tail = None
        for batch in batches:
            if tail is None:
                yield batch.head(window).assign(seam=seam)
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            fresh = len(rows) - len(batch)
            for (_, size), group in rows.groupby(["pass_no", "size"]):
                new_from = max(0, fresh - group.index[0])
                pairs = _window_pairs(group.id.to_numpy(), _matrix(group.vector, size), new_from, window, threshold)
                yield pairs.assign(seam=-1)
            tail = rows.tail(window).reset_index(drop=True)
        if tail is not None:
            yield tail.assign(seam=seam + 1)

    columns = ["a", "b", "seam", *SORT_KEY, "vector"]
    return lambda batches: (out.reindex(columns=columns).astype(_NULLABLE) for out in compare(batches))


_NULLABLE = dict.fromkeys(["a", "b", "seam", *SORT_KEY], "Int64")


def _compare_seam(window: int, threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(SORT_KEY)
        found = [
            _window_pairs(group.id.to_numpy(), _matrix(group.vector, size), 0, 2 * window, threshold)
            for (_, size), group in rows.groupby(["pass_no", "size"])
        ]
        return pd.concat(found)

    return compare


def _count_links(threshold: float):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, group in rows.groupby("size"):
            units, copies = _matrix(group.vector, group["size"].iloc[0]), group.copies.to_numpy()
            low, high = (np.flatnonzero(group.block == rows[side].iloc[0]) for side in ("low", "high"))
            close = units[low] @ units[high].T >= threshold
            if rows.low.iloc[0] == rows.high.iloc[0]:
                np.fill_diagonal(close, False)
            else:
                parts.append(pd.DataFrame({"key": group.key.iloc[high], "links": copies[low] @ close}))
            parts.append(pd.DataFrame({"key": group.key.iloc[low], "links": close @ copies[high]}))
        return pd.concat(parts)

    return count


def vector_components(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = THRESHOLD,
    passes: int | None = None,
    window: int = WINDOW,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    ``n_links`` counts the other vectors at a cosine of at least ``threshold``
    within the row's component, ``component_id`` is the smallest id reachable
    by links and ``kept`` marks that row. Equal vectors are compared once, as
    a class with a number of copies. By default there are as many ``passes`` as
    find ``RECALL`` of the links just at the threshold among so many vectors;
    nothing below it is linked.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without an id, link with nothing. Vectors of different lengths
    are never compared. Rows that share an id but not their vector count as
    one vector in a component.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    usable = (
        "id is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)"
    )
    classes = staged(
        rows.where(usable)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("vector")),
        "vector-classes",
    )

    n_classes = classes.count()
    passes = passes or passes_needed(n_classes, window, threshold)
    partitions = max(1, n_classes * passes // PARTITION_ROWS)
    found = staged(
        classes.select("id", "vector")
        .mapInPandas(_coded(passes), "pass_no int, size int, code long, id long, vector binary")
        .repartitionByRange(partitions, *SORT_KEY)
        .sortWithinPartitions(*SORT_KEY)
        .mapInPandas(
            _compare_sorted(window, threshold),
            "a long, b long, seam long, pass_no long, size long, code long, id long, vector binary",
        ),
        "vector-pairs",
    )
    across = (
        found.where("seam >= 0")
        .select("seam", *SORT_KEY, "vector")
        .groupBy("seam")
        .applyInPandas(_compare_seam(window, threshold), "a long, b long")
    )
    components = connected_components(found.where("seam < 0").select("a", "b").unionByName(across))

    members = classes.join(components.withColumnRenamed("node", "id"), "id")
    blocks = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    links = (
        members.join(blocks, "component")
        .withColumn("block", F.expr("pmod(key, blocks)"))
        .select("component", "key", "copies", "vector", "block", other.alias("other"))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .drop("other")
        .mapInPandas(_packed_units, "component long, key long, copies long, size int, vector binary,"
                     " block long, low long, high long")
        .groupBy("component", "low", "high")
        .applyInPandas(_count_links(threshold), "key long, links long")
        .groupBy("key")
        .agg(F.sum("links").alias("links"))
    )
    linked = (
        classes.join(links, "key", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(linked, "vector", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        (F.col("id").isNotNull() & (F.coalesce("component_id", "id") == F.col("id"))).alias("kept"),
    )


def _packed_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["size"] = batch.vector.map(len)
        batch["vector"] = [_unit(vector[None, :])[0].tobytes() for vector in batch.vector]
        yield batch[["component", "key", "copies", "size", "vector", "block", "low", "high"]]


def embedding_components(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``embeddings`` table."""
    return vector_components(spark.read.parquet(f"{lake_folder}/embeddings.parquet"))
