"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of the training texts: tasks count lots of text as
numpy arrays and shuffle them, cut by ranges of a 64-bit key, to the tasks that
add up one range each. The sums stay in files of sorted keys and their values,
one per range, so neither the driver nor a task ever holds the model. Workers
map the files into memory and look the n-grams of whole lots of text up in key
order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyarrow import memory_map
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.words import STEP, mixed
from ledgerline.workspace import fresh_folder

ORDER = 2
FOLDS = 5
HELD_OUT_FOLD = 1
#: Text whose n-grams one task counts, or scores, at once.
COUNTED_BYTES, SCORED_BYTES = 8_000_000, 4_000_000
#: Training text whose n-grams fall, on average, in one range of keys.
RANGE_BYTES = 16_000_000
#: Bytes hashed at once.
SLICE = 1 << 20
#: Stand before the first and after the last word of a text.
START, END = np.uint64(1), np.uint64(2)
FACTOR = 0x9E3779B97F4A7C15
SEPARATOR = re.compile(rb"[ \t-\r]")
SOLID = np.array([not SEPARATOR.match(bytes([b])) for b in range(256)])
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)

PIECES = "kind string, level int, key_range int, n long, sums binary, path string, tallies array<long>"
NAMES = [part.split()[0] for part in PIECES.split(", ")]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    factors = (FACTOR, pow(FACTOR, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, factor, np.uint64)) for factor in factors)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and a 64-bit hash of it."""
    starts, hashes, low = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while low < len(data):
        cut = SEPARATOR.search(data, low + SLICE)
        part = np.frombuffer(data, np.uint8, (cut.start() if cut else len(data)) - low, low)
        up, down = _powers(-(-len(part) // SLICE) * SLICE)
        edges = np.flatnonzero(np.diff(SOLID[part], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[part] * up[: len(part)])])
        starts.append(first + low)
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        low += len(part)
    return np.concatenate(starts), np.concatenate(hashes)


def lots(texts: list[str | None], limit: int) -> Iterator[list[bytes]]:
    """The texts, A-Z lower-cased, in lots of about ``limit`` bytes; null is empty."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().lower())
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


class Tokens:
    """The tokens of a lot: words, then one end per text, each with the tokens before it."""

    def __init__(self, texts: list[bytes]):
        starts, words = word_hashes(b"\n".join(texts))
        ends = np.cumsum([len(text) + 1 for text in texts])
        self.n_words = np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(texts))
        last = np.cumsum(self.n_words + 2) - 1
        first = last - self.n_words - 1
        self.all = np.zeros(last[-1] + 1, np.uint64)
        inside = np.ones(len(self.all), bool)
        inside[first] = inside[last] = False
        self.all[inside], self.all[first], self.all[last] = words, START, END
        inside[last] = True
        self.places = np.flatnonzero(inside)
        self.text = np.repeat(np.arange(len(texts)), self.n_words + 1)
        self.first = first[self.text]

    def columns(self, order: int) -> list[np.ndarray]:
        """Each token after the ``order`` - 1 tokens before it; starts fill up the beginnings."""
        return [self.all[np.maximum(self.places - back, self.first)] for back in range(order - 1, -1, -1)]


def ngram_keys(columns: list[np.ndarray]) -> np.ndarray:
    """One evenly spread key per n-gram; a word's own is its hash."""
    keys = columns[0]
    for column in columns[1:]:
        keys = mixed(keys + STEP) + column
    return keys


def summed(columns: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct n-grams in key order, with the sums of their values."""
    keys = ngram_keys(columns)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sums = np.add.reduceat(values[:, order], first, axis=1)
    return keys[first], [column[order[first]] for column in columns], sums


def _packed(columns: list[np.ndarray], values: np.ndarray) -> bytes:
    """N-grams and their values, compressed; sorted by the last word, of which only the steps are kept."""
    order = np.argsort(columns[-1])
    *others, last = (column[order] for column in columns)
    parts = [np.diff(last, prepend=np.uint64(0)), *others, *values[:, order]]
    return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)


def _unpacked(packed: bytes, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values that were packed."""
    last, *parts = np.frombuffer(zstandard.decompress(packed), np.uint64).reshape(-1, n)
    return np.array([*parts[: width - 1], np.cumsum(last)]), np.array(parts[width - 1 :]).view(np.int64)


def _pieces(kind: str, level: int, columns: list[np.ndarray], values: np.ndarray, bits: int) -> list[tuple]:
    """Sums cut by key ranges, one row per range that has any."""
    keys, columns, sums = summed(columns, values)
    cuts = np.searchsorted(keys, _range_starts(bits)).tolist() + [len(keys)]
    return [
        (kind, level, k, high - low, _packed([column[low:high] for column in columns], sums[:, low:high]), None, None)
        for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
        if low < high
    ]


def _range_starts(bits: int) -> np.ndarray:
    return np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)


def _counted(order: int, bits: int):
    """Counts of the words and n-grams of each lot of text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = (text for batch in batches for text in batch.text)
        for lot in lots(texts, COUNTED_BYTES):
            tokens = Tokens(lot)
            ones = np.ones((1, len(tokens.places)), np.int64)
            pieces = _pieces("words", 1, tokens.columns(1), ones, bits)
            yield pd.DataFrame(pieces + _pieces("ngrams", order, tokens.columns(order), ones, bits), columns=NAMES)

    return count


def _merged(folder: str, bits: int):
    """Add up the pieces of one key range, store the sums, and count what follows from them.

    From the different n-grams of a level follow the tallies of their contexts
    and, each counted once, the n-grams one word shorter.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        kind, level, key_range = rows.kind[0], int(rows.level[0]), int(rows.key_range[0])
        width = level if kind == "ngrams" else 1
        pieces = [_unpacked(packed, n, width) for packed, n in zip(rows.sums, rows.n, strict=True)]
        columns, counts = (np.concatenate(parts, axis=1) for parts in zip(*pieces, strict=True))
        keys, columns, sums = summed(list(columns), counts)
        path = f"{folder}/{uuid.uuid4().hex}"
        files, place = FileSystem.from_uri(path)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        with files.open_output_stream(place) as out:
            out.write(keys.tobytes())
            out.write(sums.astype(np.float64 if kind == "words" else np.float32).tobytes())
        once = [int((sums[0] == times).sum()) for times in range(1, 5)]
        tallies = once if kind == "ngrams" else [int(sums[0].sum())]
        found = [(kind, level, key_range, len(keys), None, path, tallies)]
        if kind == "ngrams":
            context = ngram_keys(columns[:-1]) if level > 1 else np.zeros(len(keys), np.uint64)
            kinds = np.stack([sums[0], sums[0] == 1, sums[0] == 2, sums[0] > 2]).astype(np.int64)
            found += _pieces("contexts", level, [context], kinds, bits)
            if level > 1:
                found += _pieces("ngrams", level - 1, columns[1:], np.ones((1, len(keys)), np.int64), bits)
        return pd.DataFrame(found, columns=NAMES)

    return merge


def discounts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, from how many n-grams occur once to four times."""
    if min(once, twice, thrice, four_times) > 0:
        share = once / (once + 2 * twice)
        found = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four_times / thrice]
        if all(0 < taken < k for k, taken in enumerate(found, 1)):
            return np.array([0.0, *found])
    return np.array([0.0, 0.5, 1.0, 1.5])  # too few n-grams to tell


class NgramModel(NamedTuple):
    """Where the sorted arrays are, and the few numbers they share."""

    order: int
    bits: int
    #: (kind, level) to the (path, length) of each key range.
    files: dict[tuple[str, int], dict[int, tuple[str, int]]]
    discounts: dict[int, np.ndarray]
    n_tokens: int
    n_different: int

    def look_up(self, kind: str, level: int, keys: np.ndarray) -> np.ndarray:
        """Values of each key, zeros for unknown ones; ranges are visited, and mapped, one after the other."""
        keys, back = np.unique(keys, return_inverse=True)
        found = np.zeros((4 if kind == "contexts" else 1, len(keys)))
        cuts = np.searchsorted(keys, _range_starts(self.bits)).tolist() + [len(keys)]
        for key_range, (path, n) in self.files.get((kind, level), {}).items():
            low, high = cuts[key_range : key_range + 2]
            if low < high:
                known, values = _mapped(path, n, np.float64 if kind == "words" else np.float32)
                at = np.minimum(np.searchsorted(known, keys[low:high]), n - 1)
                found[:, low:high] = np.where(known[at] == keys[low:high], values[:, at], 0)
        return found[:, back]

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Chance of each token after the ones before it."""
        chance = np.full(len(tokens.places), 1 / (self.n_different + 1))
        for level in range(1, self.order + 1):
            columns = tokens.columns(level)
            context = ngram_keys(columns[:-1]) if level > 1 else np.zeros(len(chance), np.uint64)
            total, *kinds = self.look_up("contexts", level, context)
            count = self.look_up("ngrams", level, ngram_keys(columns))[0]
            taken = self.discounts[level]
            own = count - taken[np.minimum(count, 3).astype(int)]
            known = total > 0
            shared = taken[1:] @ np.array(kinds) * chance
            chance = np.where(known, (own + shared) / np.where(known, total, 1), chance)
        return chance


def _mapped(path: str, n: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a file; mapped where workers can open it, else read for this one use."""
    files, place = FileSystem.from_uri(path)
    if isinstance(files, LocalFileSystem):
        data = memory_map(place).read_buffer()
    else:
        with files.open_input_file(place) as stored:
            data = stored.read_buffer()
    return np.frombuffer(data, np.uint64, n), np.frombuffer(data, kind, offset=8 * n).reshape(-1, n)


def ngram_model(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Learn from the ``text`` column of all rows; null is an empty text, which still has an end."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // RANGE_BYTES).bit_length()
    folder = fresh_folder(texts.sparkSession, "ngrams")
    pieces, stored = texts.select("text").mapInPandas(_counted(order, bits), PIECES), []
    # N-grams of each length follow from those one word longer, the contexts of the shortest last.
    for _ in range(order + 1):
        merged = staged(
            pieces.groupBy("kind", "level", "key_range").applyInPandas(_merged(folder, bits), PIECES), "ngram-sums"
        )
        stored += merged.where("path is not null").select("kind", "level", "key_range", "path", "n", "tallies").collect()
        pieces = merged.where("path is null")
    files: dict[tuple[str, int], dict[int, tuple[str, int]]] = {}
    for row in stored:
        files.setdefault((row.kind, row.level), {})[row.key_range] = (row.path, row.n)
    tallies = {
        level: np.sum([row.tallies for row in stored if (row.kind, row.level) == ("ngrams", level)] or [[0] * 4], axis=0)
        for level in range(1, order + 1)
    }
    words = [row for row in stored if row.kind == "words"]
    taken = {level: discounts(*map(int, counts)) for level, counts in tallies.items()}
    return NgramModel(order, bits, files, taken, sum(row.tallies[0] for row in words), sum(row.n for row in words))


SCORES = "n_tokens long, n_known long, base_score double, score double"


def text_scores(model: NgramModel):
    """A column function: log10 probability of each text by the model and by word counts alone."""

    def score(texts: list[bytes]) -> pd.DataFrame:
        tokens = Tokens(texts)
        counts = model.look_up("words", 1, tokens.columns(1)[0])[0]
        alone = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_different + 1))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.text, values, len(texts))

        return pd.DataFrame(
            {
                "n_tokens": tokens.n_words + 1,
                "n_known": per_text(counts > 0).astype(np.int64),
                "base_score": per_text(np.log10(alone)),
                "score": per_text(np.log10(model.probabilities(tokens))),
            }
        )

    @F.pandas_udf(SCORES)
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([score(lot) for lot in lots(batch, SCORED_BYTES)], ignore_index=True)

    return scores


def likelihoods(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The model learns from the documents outside the held-out fold, which the
    CRC-32 of the id decides; those without an id are never learned from.
    Null texts are empty: their only token is the end. Perplexity is
    ``10 ** (-score / n_tokens)``. Without any training text every token has
    the chance of an unknown one.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    rows = documents.select("doc_id", F.coalesce(fold == HELD_OUT_FOLD, F.lit(True)).alias("held_out"), "text")
    model = ngram_model(rows.where("not held_out"), order)
    scored = rows.select("doc_id", "held_out", text_scores(model)("text").alias("of"))
    return scored.select(
        "doc_id", "held_out", "of.n_tokens", "of.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "of.base_score", "of.score"
    )


def document_likelihoods(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table by a model of four fifths of it."""
    return likelihoods(spark.read.parquet(f"{lake_folder}/documents.parquet"))
