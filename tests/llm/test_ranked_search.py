"""Ranked search against scoring every document. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from ledgerline.llm import ranked_search
from ledgerline.llm.ranked_search import ImpactLists, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(documents, items, k):
    texts = [(doc_id, Counter(words(text))) for doc_id, text in documents]
    n_docs = sum(bool(counts) for _, counts in texts)
    total = sum(counts.total() for _, counts in texts)
    holders = Counter(term for _, counts in texts for term in counts)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in texts:
            length = 50 + 50 * counts.total() * n_docs // max(total, 1)
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * length))
                for term in set(words(text))
                if counts[term]
            )
            scores.append((-score, doc_id is None, doc_id))
        scores = sorted(row for row in scores if row[0] < 0)[:k]
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores, 1)]
    return sorted(found, key=lambda row: (row[0], row[1]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = [f"{stem}{k}" for stem in ("w", "É", "N") for k in range(40)]
    zipf = [1 / (k + 1) for k in range(len(vocabulary))]
    documents = [
        (3 * k % 701, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, zipf, k=rng.randint(1, 60))))
        for k in range(400)
    ]
    odd = [(900, None), (901, ""), (902, "?! -"), (None, documents[0][1]), documents[1], (903, "w1 " * 3000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=12))) for k in range(15)]
    return documents + odd, [*items, (50, ""), (51, None), (52, "nowhere"), (53, documents[7][1].upper())]


@pytest.mark.parametrize("lot", [ranked_search.LOT_POSTINGS, 300])
def test_search_equals_scoring_everything(spark, texts, monkeypatch, lot):
    monkeypatch.setattr(ranked_search, "LOT_POSTINGS", lot)
    documents, items = texts
    tables = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(texts, ("doc_id", "item_id"), strict=True)]
    found = sorted(map(tuple, ranked_documents(*tables, k=10).collect()))
    assert found == ranked_by_hand(documents, items, 10)
    assert ranked_documents(tables[0].limit(0), tables[1]).collect() == []
    assert ranked_documents(tables[0], tables[1].limit(0)).collect() == []


def test_queries_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 600)
    documents, items = texts
    tables = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(texts, ("doc_id", "item_id"), strict=True)]
    assert sorted(map(tuple, ranked_documents(*tables, k=3).collect())) == ranked_by_hand(documents, items, 3)


def test_search_stops_before_the_ends_of_the_lists():
    """One document far above the others is found without looking most of them up."""
    n, rng = 5_000, np.random.default_rng(2)
    documents, terms = np.tile(np.arange(n), 2), np.repeat([0, 1], n)
    impacts = rng.integers(1, 50, 2 * n)
    impacts[[17, n + 17]] = 10_000
    lists = ImpactLists(terms, documents, impacts, 2)
    found, scores = lists.best(np.array([0, 1]), 1, 1)
    assert found[scores.argmax()] == 17 and len(found) < 10
    assert lists.unseen.all()
