"""Removal of passages that repeat across a corpus, by prefix-free parsing and suffix sorting.

A rolling hash picks trigger positions from the bytes around them, which cuts
every text into phrases such that equal passages are cut alike. A phrase holds
all passages that share its trigger, and no passage is longer than a phrase,
so the parse is needed only as the order of phrases in the corpus. Of equal
phrases the first one stays; this settles copied text without looking inside.
Different phrases around one trigger are the dictionary. They are cut once
more, into parts whose passages share their middle, and the suffixes of parts
with the same middle are sorted, which brings equal passages together.

Only what stays is sent back to its text: however often a passage occurs, it
has one first place, so text copied everywhere meets in no single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.words import mixed

PASSAGE = 100
#: Bytes whose hash can make a trigger; every passage holds one among its first PASSAGE - TRIGGER + 1 positions.
TRIGGER = 32
CHOICES = PASSAGE - TRIGGER + 1
#: Passages of a part start at most this far apart; it divides CHOICES.
PART = 23
#: Bytes that all passages of a part share.
MIDDLE = PASSAGE - PART + 1
CHUNK_BYTES = 4_000_000
# A phrase's place in its text: start, number of passages and a checksum of the text, which tells texts with one doc_id apart.
COUNT_BITS, CHECK_BITS = 7, 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)


class Hashes:
    """Rolling hashes of fixed-length byte strings, with the powers they need kept for the longest text yet."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, data: np.ndarray, *widths: int) -> list[np.ndarray]:
        """For each width, the hash of the string of that length at every position."""
        if len(self.up) <= len(data):
            for name, factor in (("up", FACTOR), ("down", INVERSE)):
                steps = np.full(2 * len(data) + 1, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=sums[1:])
        return [mixed((sums[w:] - sums[:-w]) * self.down[: len(data) + 1 - w]) for w in widths]


def parse(triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text of ``PASSAGE`` bytes or more as trigger position, first passage start and number of passages.

    The trigger of a passage is the smallest hash among its first ``CHOICES``
    positions, leftmost if equal, so it depends on the passage alone.
    """
    lowest = (triggers & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(triggers), dtype=np.uint64)
    width = 1
    while 2 * width <= CHOICES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(lowest) - CHOICES + width], lowest[CHOICES - width :])
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[starts], starts, np.diff(starts, append=len(chosen))


def _check(text: bytes) -> int:
    return int.from_bytes(sha256(text).digest()[:4]) >> (32 - CHECK_BITS)


def _place(starts: np.ndarray, counts: np.ndarray, check: np.ndarray | int) -> np.ndarray:
    return (starts << (COUNT_BITS + CHECK_BITS)) | (counts << CHECK_BITS) | check


def _own_places(places: np.ndarray, check: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and numbers of passages of the places in this very text."""
    places = np.asarray(places, np.int64)
    places = places[(places & ((1 << CHECK_BITS) - 1)) == check]
    return places >> (COUNT_BITS + CHECK_BITS), (places >> CHECK_BITS) & ((1 << COUNT_BITS) - 1)


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per phrase: trigger hash, hash of the whole phrase, and where it is."""
    hashes = Hashes()
    for batch in batches:
        parts, held = [], 0
        for key, text in zip(batch.doc_key, batch.text, strict=True):
            text = (text or "").encode()
            if len(text) < PASSAGE:
                continue
            triggers, passages = hashes.of(np.frombuffer(text, np.uint8), TRIGGER, PASSAGE)
            chosen, starts, counts = parse(triggers)
            phrase = mixed(passages[starts] + counts.astype(np.uint64)) ^ passages[starts + counts - 1]
            place = _place(starts, counts, _check(text))
            parts.append((np.full(len(starts), key), triggers[chosen].view(np.int64), phrase.view(np.int64), place))
            held += len(starts)
            if held > 200_000:
                yield _first_of_each(parts)
                parts, held = [], 0
        if parts:
            yield _first_of_each(parts)


def _first_of_each(parts: list[tuple]) -> pd.DataFrame:
    """The first place of every phrase among these texts, so that copies are not shuffled one by one."""
    key, trigger, phrase, place = (np.concatenate(side) for side in zip(*parts, strict=True))
    order = np.lexsort((place, key, phrase))
    order = order[np.diff(phrase[order], prepend=~phrase[order[0]]) != 0]
    return pd.DataFrame({"doc_key": key[order], "trigger": trigger[order], "phrase": phrase[order], "place": place[order]})


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wanted phrases, cut where a passage's distance to the trigger passes a multiple of ``PART``.

    Equal passages are equally far from their trigger, so they fall in parts
    with the same middle.
    """
    hashes = Hashes()
    for batch in batches:
        found, held = [], 0
        for key, text, places in zip(batch.doc_key, batch.text, batch.places, strict=True):
            text = (text or "").encode()
            check = _check(text)
            starts, counts = _own_places(places, check)
            if not len(starts):
                continue
            triggers, middles = hashes.of(np.frombuffer(text, np.uint8), TRIGGER, MIDDLE)
            chosen, firsts, _ = parse(triggers)
            # The last start a part can have is where the shared middle begins.
            last = chosen[np.searchsorted(firsts, starts)][:, None] - np.arange(0, CHOICES, PART)
            begin = np.maximum(starts[:, None], last - PART + 1)
            size = np.minimum((starts + counts)[:, None], last + 1) - begin
            last, begin, size = last[size > 0], begin[size > 0], size[size > 0]
            cut = [text[b : b + n + PASSAGE - 1] for b, n in zip(begin.tolist(), size.tolist(), strict=True)]
            found.append((np.full(len(cut), key), middles[last].view(np.int64), _place(begin, size, check), cut))
            held += len(cut)
            if held > 20_000:
                yield _frame(found)
                found, held = [], 0
        if found:
            yield _frame(found)


def _frame(found: list[tuple]) -> pd.DataFrame:
    key, middle, place, cut = zip(*found, strict=True)
    return pd.DataFrame(
        {
            "doc_key": np.concatenate(key),
            "middle": np.concatenate(middle),
            "place": np.concatenate(place),
            "bytes": list(chain.from_iterable(cut)),
        }
    )


def equal_passages(phrases: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, start and rank of every passage; equal ranks mean equal bytes.

    Suffixes of all phrases are sorted by their first 8, 16, 32, 64 and at
    last ``PASSAGE`` bytes, each time by pairs of the ranks before.
    """
    sizes = np.array([len(p) for p in phrases])
    data = np.frombuffer(b"".join(phrases) + bytes(PASSAGE), np.uint8).astype(np.uint64)
    rank = data[:-7].copy()
    for k in range(1, 8):
        rank = (rank << np.uint64(8)) | data[k : len(data) - 7 + k]
    rank, width = np.unique(rank, return_inverse=True)[1], 8
    begins = np.cumsum(sizes) - sizes
    counts = sizes - PASSAGE + 1
    owner = np.repeat(np.arange(len(phrases)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    while 2 * width < PASSAGE:
        pairs = rank[:-width] * np.int64(len(data)) + rank[width:]
        rank, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    at = begins[owner] + start
    pairs = rank[at] * np.int64(len(data)) + rank[at + PASSAGE - width]
    return owner, start, np.unique(pairs, return_inverse=True)[1]


def _first_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of passages that stand in no earlier part; parts come by middle, then corpus order."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = rows.middle.iloc[-1] if len(rows) else None
        ready = rows.middle != last
        if rows.bytes.map(len).sum() < CHUNK_BYTES or not ready.any():
            held = rows
            continue
        yield _settled(rows[ready])
        held = rows[~ready].reset_index(drop=True)
    if held is not None and len(held):
        yield _settled(held)


def _settled(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["middle", "doc_key", "place"])
    shared = rows.duplicated("middle", keep=False)
    # Passages of one part all differ, since their distances to the trigger do.
    alone, rows = rows.loc[~shared, ["doc_key", "place"]], rows[shared]
    if not len(rows):
        return alone
    owner, start, rank = equal_passages(rows.bytes.to_list())
    first = np.unique(rank, return_index=True)[1]
    first.sort()
    owner, start = owner[first], start[first]
    opens = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    counts = np.diff(opens, append=len(owner))
    place = rows.place.to_numpy()[owner[opens]]
    begins = (place >> (COUNT_BITS + CHECK_BITS)) + start[opens]
    kept = {
        "doc_key": rows.doc_key.to_numpy()[owner[opens]],
        "place": _place(begins, counts, place & ((1 << CHECK_BITS) - 1)),
    }
    return pd.concat([alone, pd.DataFrame(kept)], ignore_index=True)


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text less the passages that have no first place in it, with the number of bytes and runs removed."""
    for batch in batches:
        rows = []
        for text, places in zip(batch.text, batch.places, strict=True):
            text = (text or "").encode()
            if len(text) < PASSAGE:
                rows.append((len(text), 0, 0, text))
                continue
            starts, counts = _own_places([] if places is None else places, _check(text))
            edges = np.zeros(len(text) - PASSAGE + 2, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts, -1)
            # Runs of repeated passages: where each begins, and the passage after its end.
            turns = np.flatnonzero(np.diff(np.cumsum(edges[:-1]) == 0, prepend=False, append=False))
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, turns[::2], 1)
            np.add.at(edges, turns[1::2] + PASSAGE - 1, -1)
            removed = np.cumsum(edges[:-1]) > 0
            runs = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
            rows.append((len(text), int(removed.sum()), runs, np.frombuffer(text, np.uint8)[~removed].tobytes()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield out.assign(doc_id=batch.doc_id.astype("Int64").to_numpy())


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document, ``kept`` being the remaining bytes.

    A byte is removed if a string of ``PASSAGE`` bytes around it also starts
    earlier: in a document with a smaller doc_id, or further up in the same
    one. Strings are judged on the texts as given and never cross documents.
    Null texts are empty. A null doc_id comes before all others; texts that
    share a doc_id are told apart, and exact repeats of a row count as one.
    What is left of a text may end within a character, so it stays bytes.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("doc_key"), "doc_id", "text")
    trigger = Window.partitionBy("trigger")
    same = Window.partitionBy("trigger", "phrase").orderBy("doc_key", "place")
    firsts = staged(
        texts.select("doc_key", "text")
        .mapInPandas(_phrases, "doc_key long, trigger long, phrase long, place long")
        .repartition("trigger")
        .withColumn("nth", F.row_number().over(same))
        .where("nth = 1")
        .withColumn("varied", F.min("phrase").over(trigger) != F.max("phrase").over(trigger))
        .select("doc_key", "place", "varied"),
        "first-phrases",
    )

    def by_text(found: DataFrame) -> DataFrame:
        # The texts are shuffled once for both joins.
        return found.groupBy("doc_key").agg(F.collect_list("place").alias("places")).hint("merge")

    within = (
        texts.join(by_text(firsts.where("varied")), "doc_key")
        .mapInPandas(_parts, "doc_key long, middle long, place long, bytes binary")
        .repartition("middle")
        .sortWithinPartitions("middle", "doc_key", "place")
        .mapInPandas(_first_passages, "doc_key long, place long")
    )
    places = by_text(firsts.where("not varied").select("doc_key", "place").unionByName(within))
    return texts.join(places, "doc_key", "left").mapInPandas(
        _without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_passages(spark: SparkSession, lake_folder: str) -> DataFrame:
    """What is left of the whole ``documents`` table, as counts and a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{lake_folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
