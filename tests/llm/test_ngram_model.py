"""The n-gram model against one written with dictionaries. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import isclose, log10
from zlib import crc32

import numpy as np
import pytest

from ledgerline.llm import ngram_model
from ledgerline.llm.ngram_model import Tokens, discounts, likelihoods, word_hashes


def tokens_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*lowered.encode().split(), "end"]


class Dictionaries:
    """Interpolated modified Kneser-Ney, by its definition."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter(token for text in texts for token in tokens_of(text))
        grams = Counter()
        for text in texts:
            padded = ["start"] * (order - 1) + tokens_of(text)
            grams.update(tuple(padded[k : k + order]) for k in range(len(padded) - order + 1))
        self.grams = {order: grams}
        for level in range(order - 1, 0, -1):
            self.grams[level] = Counter(gram[1:] for gram in self.grams[level + 1])
        self.taken, self.after = {}, {}
        for level, counts in self.grams.items():
            self.taken[level] = discounts(*(sum(c == k for c in counts.values()) for k in range(1, 5)))
            self.after[level] = defaultdict(list)
            for gram, c in counts.items():
                self.after[level][gram[:-1]].append(c)

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.words) + 1)
        level, lower = len(gram), self.chance(gram[1:])
        followers = self.after[level].get(gram[:-1])
        if not followers:
            return lower
        taken = self.taken[level]
        c = self.grams[level][gram]
        return (c - taken[min(c, 3)] + lower * sum(taken[min(f, 3)] for f in followers)) / sum(followers)

    def score(self, text):
        padded = ["start"] * (self.order - 1) + tokens_of(text)
        return sum(log10(self.chance(tuple(padded[k : k + self.order]))) for k in range(len(padded) - self.order + 1))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"{stem}{k}" for k in range(60) for stem in ("a", "É", "Q")]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    rows = [(k, rng.choice(" \n\t").join(rng.choices(vocabulary, weights, k=rng.randint(0, 50)))) for k in range(300)]
    return [*rows, (400, None), (401, "  \r\n"), (402, "x" * 5000 + " a1"), rows[0], (None, "a1 only here")]


@pytest.mark.parametrize(("order", "range_bytes"), [(1, 10**9), (2, 1_000), (3, 5_000)])
def test_scores_equal_the_definition(spark, texts, monkeypatch, order, range_bytes):
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(ngram_model, "COUNTED_BYTES", 2_000)
    held_out = [doc_id is None or crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in texts]
    known = Dictionaries([text for (_, text), out in zip(texts, held_out, strict=True) if not out], order)
    total = known.words.total()
    found = likelihoods(spark.createDataFrame(texts, "doc_id long, text string"), order).collect()
    assert [row.doc_id for row in found] == [doc_id for doc_id, _ in texts]
    for row, (_, text), out in zip(found, texts, held_out, strict=True):
        tokens = tokens_of(text)
        base = sum(log10((known.words[t] + 0.5) / (total + 0.5 * (len(known.words) + 1))) for t in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (out, len(tokens), total)
        assert row.n_known == sum(t in known.words for t in tokens)
        assert isclose(row.base_score, base, rel_tol=1e-9) and isclose(row.score, known.score(text), rel_tol=1e-5)


def test_empty_tables(spark, texts):
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert likelihoods(table.limit(0)).collect() == []
    alone = likelihoods(table.where("doc_id is null")).first()
    assert (alone.n_known, alone.train_tokens, alone.score) == (0, 0, 0.0)


def test_words_do_not_depend_on_where_they_stand(monkeypatch):
    monkeypatch.setattr(ngram_model, "SLICE", 64)
    ngram_model._powers.cache_clear()
    words = [b"one", b"eno", b"o" * 200, b"\xc3\x89a", b"one"] * 9
    data = b" \n ".join(words)
    starts, hashes = word_hashes(data)
    assert [data[start:].split()[0] for start in starts] == words
    assert len(np.unique(hashes)) == 4 and (hashes[:5] == hashes[5:10]).all()
    assert Tokens([b"", b"a b", b""]).n_words.tolist() == [0, 2, 0]
    ngram_model._powers.cache_clear()


def test_probabilities_sum_to_one(texts):
    known = Dictionaries([text for _, text in texts], 2)
    for before in ("start", b"a1", b"never seen"):
        assert isclose(sum(known.chance((before, word)) for word in [*known.words, "unknown"]), 1)
