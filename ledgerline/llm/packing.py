"""Packing document pieces into as few fixed-length training sequences as possible.

Each partition packs its pieces by best fit, longest first. A lower bound from
dual-feasible functions tells how few sequences those pieces could fill; where
the packing meets it, it is proven optimal and stays. Partitions above their
bound keep their full sequences, put the pieces of the others into a common
pool, and the pool is dealt out and packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerline.llm.staging import staged
from ledgerline.llm.token_pieces import default_vocabulary, token_pieces

SEQUENCE_TOKENS = 2048
PARTITION_PIECES = 100_000
ROUNDS = 5


def fewest_sequences(lengths: np.ndarray, limit: int) -> int:
    """Lower bound on the sequences that hold pieces of these lengths.

    For a cut t, pieces over limit - t count as a whole sequence, pieces under
    t as nothing and the others by their share. Each such function is
    dual-feasible, so its sum is a bound; the best one over all t counts.
    """
    pieces = np.bincount(lengths, minlength=limit + 1)
    count, total = np.cumsum(pieces), np.cumsum(pieces * np.arange(limit + 1))
    cut = np.arange(limit // 2 + 1)
    whole = count[limit] - count[limit - cut]
    shared = total[limit - cut] - np.where(cut > 0, total[cut - 1], 0)
    return int((whole - (-shared // limit)).max())


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset per piece, and the tokens in each sequence, by best-fit decreasing."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    open_by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = 0
    for k in np.argsort(-lengths, kind="stable"):
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = limit, len(filled)
            filled.append(0)
        number[k], offset[k] = chosen, filled[chosen]
        filled[chosen] += length
        left = room - length
        if left:
            open_by_room[left].append(chosen)
            rooms |= 1 << left
    return number, offset, np.array(filled, np.int64)


def _pack_partition(limit: int, round_no: int, last: bool):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        pieces = pd.concat(parts, ignore_index=True)
        number, offset, filled = best_fit(pieces.length.to_numpy(), limit)
        settled = last or len(filled) == fewest_sequences(pieces.length.to_numpy(), limit)
        base = ((round_no << 24) + TaskContext.get().partitionId()) << 32
        yield pieces.assign(sequence_id=base + number, offset=offset, settled=settled | (filled[number] == limit))

    return pack


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, none longer than ``limit``.

    Sequences are gapless from offset 0. A partition holds about
    ``PARTITION_PIECES`` pieces of a few numbers each, however many there are
    in all. An empty table gives an empty result.
    """
    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = StructType([*pieces.schema, *(StructField(name, LongType()) for name in columns[-2:])])
    schema.add("settled", BooleanType())
    pool, done = pieces, []
    for round_no in range(rounds):
        count = pool.count()
        if not count and done:
            break
        packed = staged(
            pool.repartition(1 + count // PARTITION_PIECES, F.xxhash64(*pieces.columns, F.lit(round_no))).mapInPandas(
                _pack_partition(limit, round_no, round_no == rounds - 1),
                schema,
            ),
            "packed",
        )
        done.append(packed.where("settled").select(columns))
        pool = packed.where("not settled").select(pieces.columns)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(documents: DataFrame, vocabulary: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each piece of every document."""
    pieces = staged(token_pieces(documents, vocabulary or default_vocabulary(), limit), "pieces")
    return pack_pieces(pieces, limit).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, lake_folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{lake_folder}/documents.parquet"))
