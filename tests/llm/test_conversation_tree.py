"""The prefix tree of conversations against a tree built from the whole texts. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from pyspark.sql.functions import spark_partition_id

from ledgerline.llm import conversation_tree
from ledgerline.llm.conversation_tree import conversation_tree as tree_of

SCHEMA = "conv_id long, turn long, role string, text string"


def tree_by_hand(rows):
    stored = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        stored[conv_id].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(stored):
        taken = crc32(str(conv_id).encode()) % 4
        turns = tuple(stored.get(conv_id - conv_id % 20, [])[:taken] + stored[conv_id][taken:])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    found = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = sum(not any(len(o) == len(b) + 1 and o[:-1] == b for o in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode().split()) for b in below if b)
        ids = ",".join(map(str, ends[node])).encode()
        children = sum(len(other) == len(node) + 1 for other in below)
        parent = members[node[:-1]][0] if node else None
        found.append((inside[0], len(node), parent, len(inside), children, leaves, saved, sha256(ids).hexdigest()))
    return sorted(found, key=lambda row: row[:2])


def some_rows(n_conversations, longest, seed=5):
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(3 * n_conversations), n_conversations):
        for turn in range(rng.randint(1, longest)):
            text = rng.choice(["a b", "a  b", "c d\te", "", None, "x"])
            rows.append((conv_id, turn if rng.random() < 0.9 else None, rng.choice(["user", "user", None]), text))
    return rows + rows[:5]


def test_tree_equals_the_one_of_whole_texts(spark):
    rows = some_rows(120, 6) + [(0, 2, "user", "x y")]
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], SCHEMA)
    assert sorted(map(tuple, tree_of(table).collect())) == tree_by_hand(rows)
    assert tree_of(table.limit(0)).collect() == []


def test_one_conversation_over_many_partitions(spark):
    """A conversation with most of all turns is scanned by several tasks."""
    rows = [(20, turn, "user", f"w{turn % 7} x") for turn in range(600)] + some_rows(20, 3)
    rows += [(33, turn, role, text) for conv_id, turn, role, text in rows if conv_id == 20]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, SCHEMA)
        dealt = table.repartitionByRange("conv_id", "turn").where("conv_id = 20")
        assert dealt.select(spark_partition_id()).distinct().count() > 1
        assert sorted(map(tuple, tree_of(table).collect())) == tree_by_hand(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_colliding_fingerprints_are_drawn_anew(spark, monkeypatch):
    """With tiny primes different turns share fingerprints until other ones are drawn."""
    attempts, numbered = [], conversation_tree._numbered_turns
    monkeypatch.setattr(conversation_tree, "PRIMES", (5, 7))
    monkeypatch.setattr(
        conversation_tree, "_numbered_turns", lambda rows, attempt: attempts.append(attempt) or numbered(rows, attempt)
    )
    rows = [(conv_id, turn, "user", f"w{conv_id}") for conv_id in range(7) for turn in range(2)]
    assert sorted(map(tuple, tree_of(spark.createDataFrame(rows, SCHEMA)).collect())) == tree_by_hand(rows)
    assert len(attempts) > 1
