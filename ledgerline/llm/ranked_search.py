"""Ranked lexical search: the best documents for each text of a query table.

Documents are scored by the rarity of the query's terms, their frequency in
the document and its length, in whole numbers, so equal scores are equal
everywhere. A first pass keeps the query terms of each document; a second one
searches them in bounded lots by the Best Position Algorithm: each term's
documents are listed by falling impact, documents met in one list are looked up
in all others, and what no unseen document can exceed follows from the first
position of each list that has not been seen in either way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.staging import staged

BEST = 50
#: Query texts that are searched for at once; more are split into blocks.
BLOCK_BYTES = 8_000_000
#: (term, document) pairs that one search holds in memory.
LOT_POSTINGS = 2_000_000
#: Stands for a missing doc_id, after all others.
NO_ID = 2**63 - 1
# A-Z to lower case; ASCII other than letters and digits to spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Maximal runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


class ImpactLists:
    """The documents of each term by falling impact, with direct access to a document's place in a list."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts = documents[order], np.append(impacts[order], 0)
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.n_documents = int(documents.max(initial=-1)) + 1
        keys = terms[order].astype(np.int64) * self.n_documents + self.documents
        self.places = np.argsort(keys)
        self.keys = keys[self.places]
        self.unseen = np.ones(len(keys) + 1, bool)

    def look_up(self, terms: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the documents and all their places in the lists of these terms."""
        wanted = terms[:, None].astype(np.int64) * self.n_documents + documents
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        places = self.places[at]
        return np.where(found, self.impacts[places], 0).sum(axis=0), places[found]

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) with all of the k highest scores, ties included, unless they are below ``least``."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        ends = self.starts[terms + 1]
        first_unseen = self.starts[terms].copy()
        documents, scores = np.empty(0, self.documents.dtype), np.empty(0, np.int64)
        touched, step = [], k
        while True:
            going = first_unseen < ends
            limit = self.impacts[first_unseen[going]].sum()
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
            # Only strictly below the k-th score: a document that equals it may still come first by its id.
            if not going.any() or limit < least:
                break
            reads = zip(first_unseen[going], np.minimum(first_unseen[going] + step, ends[going]), strict=True)
            places = np.concatenate([np.arange(low, high) for low, high in reads])
            met = np.unique(self.documents[places[self.unseen[places]]])
            new_scores, places = self.look_up(terms, met)
            documents, scores = np.append(documents, met), np.append(scores, new_scores)
            self.unseen[places] = False
            touched.append(places)
            for k_list in np.flatnonzero(going):
                low, high = first_unseen[k_list], ends[k_list]
                ahead = self.unseen[low:high]
                first = int(ahead.argmax())
                first_unseen[k_list] = low + first if ahead[first] else high
            step *= 2
        for places in touched:
            self.unseen[places] = True
        return documents, scores


def _highest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _postings(numbers: dict[bytes, int]):
    """Per document, its number of terms and which query terms it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.text:
                words = terms_of(text)
                held = Counter(filter(numbers.__contains__, words))
                lengths.append(len(words))
                terms.append(np.fromiter(map(numbers.__getitem__, held), np.int32, len(held)))
                counts.append(np.fromiter(held.values(), np.int32, len(held)))
            yield pd.DataFrame({"doc_id": batch.doc_id, "n": lengths, "terms": terms, "counts": counts})

    return count


def _search(queries: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    """The k best documents of a partition for each query, (query, doc_id, score)."""

    def lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch.terms.map(len).sum())
            if size >= LOT_POSTINGS:
                yield pd.concat(held)
                held, size = [], 0
        if size:
            yield pd.concat(held)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for lot in lots(batches):
            ids, terms = lot.doc_id.to_numpy(), np.concatenate(lot.terms.to_list())
            documents = np.repeat(np.arange(len(ids)), lot.terms.map(len))
            counts = np.concatenate(lot.counts.to_list()).astype(np.int64)
            lengths = 50 + np.array([50 * n * n_documents // n_terms for n in lot.n.tolist()], np.int64)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[documents]))
            lists = ImpactLists(terms, documents, impacts, len(weights))
            for number, query in enumerate(queries):
                known_ids, known_scores = best[number]
                least = max(1, known_scores[-1]) if len(known_scores) == k else 1
                found, scores = lists.best(query, k, least)
                found, scores = ids[found[scores > 0]], scores[scores > 0]
                best[number] = _highest(np.append(known_ids, found), np.append(known_scores, scores), k)
        for number, (found, scores) in enumerate(best):
            if len(found):
                yield pd.DataFrame({"query": number, "doc_id": found, "score": scores})

    return search


def _ranked_block(documents: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """``ranked_documents`` for queries that fit in memory."""
    spark = documents.sparkSession
    numbers = {term: number for number, term in enumerate(sorted(set().union(*items.values())))}
    queries = [np.array(sorted(numbers[term] for term in terms), np.int64) for terms in items.values()]
    rows = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    postings = staged(
        rows.mapInPandas(_postings(numbers), "doc_id long, n long, terms array<int>, counts array<int>"), "postings"
    )
    n_documents, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    found = postings.where("size(terms) > 0").mapInPandas(
        _search(queries, weights, n_documents, n_terms, k), "query long, doc_id long, score long"
    )
    names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .join(F.broadcast(names), "query")
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
    )


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each item.

    Equal scores rank by doc_id, a missing one last; repeated documents rank
    one by one. Texts that share an item_id (or have none) are one query.
    Texts without a term, null ones included, neither find nor are found.
    Queries are searched for in blocks of bounded size, each against all documents.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        items: dict[int | None, set[bytes]] = {}
        chosen = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        for item_id, text in chosen.select("item_id", "text").collect():
            items.setdefault(item_id, set()).update(terms_of(text))
        found.append(_ranked_block(documents, items, k))
    return reduce(DataFrame.unionByName, found)


def documents_for_benchmark(spark: SparkSession, lake_folder: str) -> DataFrame:
    """The best documents of the whole ``documents`` table for every ``benchmark`` item."""
    documents, items = (spark.read.parquet(f"{lake_folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(documents, items)
