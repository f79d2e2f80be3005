"""Quality rules on repetition: how much of a text repeats earlier or later parts of itself.

A suffix array over the words of a text brings equal passages side by side;
the longest common prefix of neighbours gives every maximal repeated passage.
Their spans are united, and a text is rejected when they cover too large a
share of its words or when one passage is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import WordFingerprints, window_fingerprints

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LONGEST_REPEAT = 100
CHUNK_WORDS = 100_000
#: Common prefixes are compared symbol by symbol, for all suffixes at once, up to this length.
SHORT = 32

PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " longest_repeat long, base_failed boolean, kept boolean"
)


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of an integer sequence and the common prefix length of neighbours.

    Prefix doubling: ranks of passages of 1, 2, 4, ... symbols until all
    differ. Only the last ranks are kept, so memory grows with the sequence alone.
    """
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1]
    while rank.max(initial=0) + 1 < n:
        pairs = rank * np.int64(n + 1)
        pairs[: max(0, n - width)] += rank[width:] + 1
        rank, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    order = np.argsort(rank, kind="stable")
    return order, common_prefixes(symbols, order)


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each two neighbours in suffix order.

    Where a suffix and the one sorted before it follow equal symbols, their
    common prefix is that of the suffix one symbol earlier, less one. Only the
    others are compared, which takes n log n steps in all, however long they are.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    compared[1:] = (before[1:] < 1) | (symbols[:-1] != symbols[before[1:] - 1])
    length = np.zeros(n, np.int64)
    open_ends = np.flatnonzero(compared & (before >= 0))
    for step in range(SHORT):
        open_ends = open_ends[np.maximum(open_ends, before[open_ends]) + step < n]
        open_ends = open_ends[symbols[open_ends + step] == symbols[before[open_ends] + step]]
        length[open_ends] = step + 1
    for at in open_ends.tolist():
        other, same, size = int(before[at]), SHORT, SHORT
        while size:
            size = min(size, n - same - max(at, other))
            differ = symbols[at + same : at + same + size] != symbols[other + same : other + same + size]
            first = int(differ.argmax()) if differ.any() else size
            same, size = same + first, 2 * size if first == size else 0
        length[at] = same
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return (length[last] - (np.arange(n) - last))[order[1:]]


def repeated_words(texts: list[np.ndarray], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside passages of at least ``window`` words found twice, and the longest such passage."""
    covered, longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    repeating = []
    for k, words in enumerate(texts):
        found = window_fingerprints(words, window)
        if len(found) > 1 and len(np.unique(found)) < len(found):
            repeating.append(k)
    if not repeating:
        return covered, longest
    sizes = np.array([len(texts[k]) for k in repeating])
    owner = np.repeat(np.arange(len(repeating)), sizes)
    words = np.unique(np.concatenate([texts[k] for k in repeating]), return_inverse=True)[1]
    order, common = suffix_order(owner * np.int64(words.max() + 1) + words)
    reach = np.zeros(len(words), np.int64)
    np.maximum.at(reach, order[:-1], common)
    np.maximum.at(reach, order[1:], common)
    starts = np.flatnonzero(reach >= window)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + reach[starts], -1)
    inside = np.cumsum(edges[:-1]) > 0
    covered[repeating] = np.bincount(owner, weights=inside, minlength=len(repeating)).astype(np.int64)
    passages = np.zeros(len(repeating), np.int64)
    np.maximum.at(passages, owner[starts], reach[starts])
    longest[repeating] = passages
    return covered, longest


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def quality_profile(text: Column) -> Column:
    """Struct of repetition measures and the verdict for a text column (see ``PROFILE``).

    ``n_words`` words with ``word_chars`` characters; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines`` lines that equal an earlier line; ``n_repeat_words`` words
    in passages of 8 or more words that occur twice; ``longest_repeat`` the
    longest of them. ``base_failed``: under 20 words or over 30 % repeated
    words. ``kept``: neither that nor a passage of over 100 words repeated. Null and empty texts have no words
    and fail. Texts are read whole.
    """

    @F.pandas_udf(PROFILE)
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fingerprints = WordFingerprints()

        def measured(texts: list[np.ndarray], counts: list[tuple]) -> pd.DataFrame:
            covered, longest = repeated_words(texts)
            out = pd.DataFrame(counts, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"])
            out["n_repeat_words"], out["longest_repeat"] = covered, longest
            out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * covered > MAX_REPEATED_PERCENT * out.n_words)
            out["kept"] = ~(out.base_failed | (longest > MAX_LONGEST_REPEAT))
            return out

        for batch in batches:
            texts, counts, held, parts = [], [], 0, []
            for text in batch:
                data = (text or "").encode()
                words = data.split()
                texts.append(fingerprints.of(words))
                counts.append(
                    (
                        len(words),
                        len(b"".join(words).decode()),
                        len(data) - len(data.translate(None, SYMBOLS)),
                        _repeated_lines(data),
                    )
                )
                held += len(words)
                if held >= CHUNK_WORDS:
                    parts.append(measured(texts, counts))
                    texts, counts, held = [], [], 0
            parts.append(measured(texts, counts))
            yield pd.concat(parts, ignore_index=True)

    return profile(text)


def document_quality(documents: DataFrame) -> DataFrame:
    """doc_id with the quality profile of every document's whole text."""
    return documents.select("doc_id", quality_profile(F.col("text")).alias("profile")).select("doc_id", "profile.*")


def drop_repetitive(documents: DataFrame) -> DataFrame:
    """The documents whose repetition stays within the limits, columns unchanged."""
    return documents.where(quality_profile(F.col("text"))["kept"])


def document_repetition(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Quality profile of the whole ``documents`` table."""
    return document_quality(spark.read.parquet(f"{lake_folder}/documents.parquet"))
