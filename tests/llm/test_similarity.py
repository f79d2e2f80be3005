"""Near-duplicate vectors and texts, and repeated passages, against brute force on small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import repeated_passages
from ledgerline.llm.components import connected_components
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.shingle_join import candidate_groups, jaccard_components, keep_one_per_component, tree_links
from ledgerline.llm.vector_links import vector_components


def smallest_reachable(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = [*range(21), *range(100, 130)]
    assert dict(found) == smallest_reachable(nodes, [link for link in links if None not in link])
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = np.concatenate([centres + 0.12 * rng.standard_normal(centres.shape) for _ in range(6)])
    rows = [(k, vector.tolist(), "x") for k, vector in enumerate(vectors)]
    rows += [(900, rows[0][1], "copy"), (901, [2 * x for x in rows[0][1]], "scaled")]
    odd = [(950, None), (951, [0.0] * 16), (952, [float("nan")] * 16), (953, [1.0, None]), (954, []), (955, [1.0])]
    schema = "vec_id long, embedding array<double>, links string"
    table = spark.createDataFrame([*rows, *((*row, None) for row in odd), (None, rows[0][1], None)], schema)
    found = {row.vec_id: row for row in vector_components(table).collect() if row.vec_id is not None}
    units = np.array([row[1] for row in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    ids = [row[0] for row in rows]
    expected = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close), strict=True)])
    assert [found[k].n_links for k in ids] == close.sum(axis=1).tolist()
    assert {k: found[k].component_id for k in ids} == expected
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k, _ in odd)


def test_lone_pairs_at_the_threshold_are_found_among_many_vectors(spark):
    """A window of one row makes a small table as hard to search as a large one with the usual window."""
    rng = np.random.default_rng(11)
    units = rng.standard_normal((3000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = rng.standard_normal(units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([units, 0.901 * units + np.sqrt(1 - 0.901**2) * aside])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    assert vector_components(table, window=1).where("n_links = 1").count() >= 0.99 * len(vectors)


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def similar_texts():
    rng = random.Random(5)
    rows, n = [], 0
    for family in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((6, 40, 200)))]
        for _ in range(8):
            rows.append((n, edited(words, rng, rng.randrange(0, 1 + len(words) // 25))))
            n += 1
    return [*rows, (n, "Two WORDS"), (n + 1, "two\twords"), (n + 2, "words two"), (n + 3, ""), (n + 4, None), (n + 5, " \n")]


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_text_components_equal_brute_force(spark):
    rows = similar_texts()
    sets = {k: shingle_set(text) for k, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    table = spark.createDataFrame([(*row, 0) for row in [*rows, rows[0], (None, "no id")]], "doc_id long, text string, shingle int")
    found = [row for row in jaccard_components(table).collect() if row.doc_id is not None]
    assert {row.doc_id: row.component_id for row in found} == expected
    assert {row.doc_id: row.n_shingles for row in found} == {k: len(s) for k, s in sets.items()}
    kept = keep_one_per_component(table)
    assert kept.columns == table.columns
    assert {row.doc_id for row in kept.collect()} == {*expected.values(), None}
    assert jaccard_components(table.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, copies without an id, and different texts under one id."""
    first, second = (" ".join(f"{stem}{k}" for k in range(30)) for stem in "ab")
    rows = [(1, first), (1, first), (2, first), (None, first), (2, second), (None, second), (3, None), (3, None), (4, " ")]
    kept = keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, second), (3, None), (3, None), (4, " ")], key=str)


def test_texts_sharing_paragraphs_in_a_chain_form_no_large_group(spark):
    """Each set shares half of itself with the next one, a third of their union: too little for a link."""
    rows = [(k, 20, list(range(10 * k, 10 * k + 20))) for k in range(60)]
    groups = candidate_groups(spark.createDataFrame(rows, "set_key long, n_shingles long, ordered array<long>"), 40).collect()
    members = {}
    for key, group in groups:
        members.setdefault(group, set()).add(key)
    assert max(map(len, members.values())) <= 3
    assert all(any({k, k + 1} <= group for group in members.values()) for k in range(59))


def test_tree_walk_finds_all_similar_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 25))) for _ in range(120)]
    sizes = np.array([len(s) for s in sets])
    found = {(a, int(b)) for a, similar in tree_links(sets, sizes, sets, sizes, 60) for b in similar}
    members = [set(s.tolist()) for s in sets]
    assert found == {
        (a, b) for a, x in enumerate(members) for b, y in enumerate(members) if 100 * len(x & y) >= 60 * len(x | y)
    }


def without_repeats(rows, length=100):
    seen, out = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        removed = [False] * len(data)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                removed[k : k + length] = [True] * length
            seen.add(data[k : k + length])
        kept = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
        runs = sum(gone and not (k and removed[k - 1]) for k, gone in enumerate(removed))
        out[key] = (len(data), sum(removed), runs, sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("chunk", [1_000, 4_000_000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk)
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choice("abcdefgh éü\n") for _ in range(n))

    shared, line = prose(400), prose(99)
    rows = [(k, prose(rng.randrange(300)) + shared[rng.randrange(200) :] + prose(50)) for k in range(20)]
    rows += [(30, "ab" * 300), (31, "ab" * 70), (32, line + "|" + line), (33, None), (34, ""), (35, shared), (36, shared)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, place int")
    found = remove_repeated_passages(table).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, row.kept) for row in found} == without_repeats(rows)
    assert remove_repeated_passages(table.limit(0)).count() == 0
    again = remove_repeated_passages(table.where("doc_id = 35").union(table.where("doc_id = 35"))).collect()
    assert [row.n_removed for row in again] == [0, 0]


@pytest.mark.parametrize("length", [40, 85, 99, 100, 130])
def test_a_line_that_most_texts_share_between_different_words(spark, length):
    rng = random.Random(length)
    line = "".join(rng.choice("abcdefgh ") for _ in range(length))
    sides = ["".join(rng.choice("xyz") for _ in range(rng.choice([1, 2, 70]))) for _ in range(120)]
    rows = [(k, side + line + rng.choice(sides)) for k, side in enumerate(sides)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_passages(table).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, row.kept) for row in found} == without_repeats(rows)
