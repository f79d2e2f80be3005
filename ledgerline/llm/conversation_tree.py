"""Prefix tree of conversations that branch off from common starts.

Branches are stored without the turns they share: a conversation takes its
first turns from the first one of its family and goes on with its own. The
texts are never put together. Each turn is a number, a sequence of turns is a
pair (fingerprint, length), and two pairs combine into that of the joined
sequence, whatever the sequences were cut from. So the fingerprint of every
rebuilt prefix follows from the running fingerprints of two stored
conversations. Prefixes with one fingerprint form a node of the tree; the
digests of the turns they end with prove them equal, and other fingerprints are
drawn should that ever fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count, groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.staging import staged
from ledgerline.operators.spread import spread_join

#: Conversations whose ids differ only below a multiple of this share the start of the first one.
FAMILY = 20
#: A conversation takes fewer than this many turns from the first of its family.
HEAD_TURNS = 4
#: Two primes below 2**31: products of two remainders fit a long.
PRIMES = (2_147_483_647, 2_147_483_629)
#: Ids that are joined to one piece of text before the pieces of a node are hashed in order.
IDS_PER_PIECE = 10_000

NODE = ["depth", "f0", "f1"]
TURN = (
    "conv_id long, part int, n long, words long, turn_words long, digest binary, f0 long, f1 long, before0 long, before1 long"
)


def _bases(attempt: int) -> tuple[int, ...]:
    """The numbers whose powers weigh the places of turns, other ones in each attempt."""
    return tuple(1 + int.from_bytes(sha256(f"{attempt} {prime}".encode()).digest()) % (prime - 1) for prime in PRIMES)


def _running_fingerprints(attempt: int):
    """Number the sorted turns of a partition and give each the fingerprint of all turns up to it."""
    bases, salt = _bases(attempt), str(attempt).encode()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, current = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                if conv_id != current:
                    current, n, words, prints, scales = conv_id, 0, 0, (0, 0), (1, 1)
                turn_words = len(text.encode().split())
                digest = sha256(f"{len(role)} {role}{text}".encode()).digest()
                value, before = int.from_bytes(sha256(salt + digest).digest()), prints
                prints = tuple((f + s * value) % p for f, s, p in zip(prints, scales, PRIMES, strict=True))
                scales = tuple(s * b % p for s, b, p in zip(scales, bases, PRIMES, strict=True))
                n, words = n + 1, words + turn_words
                rows.append((conv_id, part, n, words, turn_words, digest, *prints, *before))
            yield pd.DataFrame(rows, columns=[name.split()[0] for name in TURN.split(", ")])

    return scan


def _numbered_turns(conversations: DataFrame, attempt: int) -> DataFrame:
    """Every turn with its place and running fingerprint, see ``TURN``.

    Turns are dealt out by ranges, so a long conversation is scanned by
    several tasks. What its earlier parts add up to is combined with the later
    ones: at most two rows per partition.
    """
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    scanned = staged(
        conversations.where("conv_id is not null")
        .select("conv_id", "turn", *filled)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(_running_fingerprints(attempt), TURN),
        "turns",
    )
    parts = scanned.groupBy("conv_id", "part").agg(F.max(F.struct("n", "words", "f0", "f1")).alias("sum"))
    split = (
        parts.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id")))
        .where("parts > 1")
        .orderBy("conv_id", "part")
        .select("conv_id", "part", "sum.*")
        .collect()
    )
    bases, earlier = _bases(attempt), []
    for _, pieces in groupby(split, key=lambda row: row.conv_id):
        n, words, prints = 0, 0, (0, 0)
        for piece in pieces:
            scales = [pow(base, n, prime) for base, prime in zip(bases, PRIMES, strict=True)]
            earlier.append((piece.conv_id, piece.part, n, words, *prints, *scales))
            parts_prints = zip(prints, scales, (piece.f0, piece.f1), PRIMES, strict=True)
            n, words, prints = n + piece.n, words + piece.words, tuple((f + s * g) % p for f, s, g, p in parts_prints)
    names = "n0 long, words0 long, e0 long, e1 long, s0 long, s1 long"
    offsets = scanned.sparkSession.createDataFrame(earlier, f"conv_id long, part int, {names}")

    def joined(k: int, name: str) -> Column:
        both = (F.col(f"e{k}") + F.col(f"s{k}") * F.col(name)) % PRIMES[k]
        return F.coalesce(both, name).alias(name)

    return scanned.join(F.broadcast(offsets), ["conv_id", "part"], "left").select(
        "conv_id",
        (F.col("n") + F.coalesce("n0", F.lit(0))).alias("n"),
        (F.col("words") + F.coalesce("words0", F.lit(0))).alias("words"),
        "turn_words",
        "digest",
        *(joined(k, f"{name}{k}") for name in ("f", "before") for k in range(2)),
    )


def _rebuilt_prefixes(turns: DataFrame, bases: tuple[int, ...], family: int, head_turns: int) -> DataFrame:
    """One row per rebuilt conversation and depth: fingerprints of that prefix and the one before it.

    ``before`` counts the words above this depth, ``total`` all of the conversation.
    """
    step = F.struct("n", "words", "turn_words", "digest", "f0", "f1", "before0", "before1")
    stored = turns.groupBy("conv_id").agg(
        F.max("n").alias("own_turns"),
        F.max("words").alias("own_words"),
        F.sort_array(F.collect_list(F.when(F.col("n") < head_turns, step))).alias("first"),
    )
    starts = stored.select(F.col("conv_id").alias("family_id"), F.col("first").alias("start"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % head_turns
    rebuilt = (
        stored.withColumn("taken", taken.cast("int"))
        .withColumn("family_id", F.col("conv_id") - F.pmod("conv_id", F.lit(family).cast("long")))
        .join(starts, "family_id", "left")
        .withColumn("head", F.coalesce(F.slice("start", F.lit(1), F.col("taken")), F.slice("first", 1, 0)))
        .withColumn("left_out", F.when(F.col("taken") > 0, F.get("first", F.col("taken") - 1)))
        .withColumn("last", F.when(F.size("head") > 0, F.get("head", F.size("head") - 1)))
        .withColumn("goes_on", F.col("own_turns") > F.col("taken"))
        .withColumn("lacking", F.col("taken") - F.size("head"))
        .select(
            "conv_id",
            "taken",
            "head",
            "left_out",
            "last",
            "lacking",
            (F.size("head") + F.greatest(F.col("own_turns") - F.col("taken"), F.lit(0))).alias("length"),
            (
                F.coalesce("last.words", F.lit(0))
                + F.when(F.col("goes_on"), F.col("own_words") - F.coalesce("left_out.words", F.lit(0))).otherwise(0)
            ).alias("total"),
        )
    )
    # The root has no turn: fingerprint 0.
    zero = F.lit(0).cast("long")
    root = F.struct(*(zero.alias(n) for n in ("n", "words", "turn_words")), F.lit(b"").alias("digest"), *(zero.alias(n) for n in ("f0", "f1", "before0", "before1")))
    heads = rebuilt.select("conv_id", "length", "total", F.explode(F.concat(F.array(root), "head")).alias("at")).select(
        "conv_id", "length", "total", F.col("at.n").alias("depth"), (F.col("at.words") - F.col("at.turn_words")).alias("before"), *(f"at.{name}" for name in ("digest", "f0", "f1", "before0", "before1"))
    )

    def moved(name: str, k: int) -> Column:
        """The head's fingerprint joined with that of the own turns after those left out."""
        # A start with fewer turns than wanted pulls the own ones forward by 1 to 3 places.
        shifts = F.array(*(F.lit(pow(bases[k], -places, PRIMES[k])) for places in range(head_turns)))
        own = F.pmod(F.col(f"{name}{k}") - F.coalesce(f"left_out.f{k}", zero), F.lit(PRIMES[k]))
        return ((F.coalesce(f"last.f{k}", zero) + F.get(shifts, "lacking") * own) % PRIMES[k]).alias(f"{name}{k}")

    own = turns.join(rebuilt, "conv_id").where("n > taken").select(
        "conv_id",
        "length",
        "total",
        (F.col("n") - F.col("lacking")).alias("depth"),
        (
            F.coalesce("last.words", zero) + F.col("words") - F.col("turn_words") - F.coalesce("left_out.words", zero)
        ).alias("before"),
        "digest",
        *(moved(name, k) for name in ("f", "before") for k in range(2)),
    )
    return heads.unionByName(own)


def _nodes(conversations: DataFrame, family: int, head_turns: int) -> tuple[DataFrame, DataFrame]:
    """The rebuilt prefixes and the nodes they form, each proven to hold one sequence of turns only."""
    for attempt in count(1):
        turns = _numbered_turns(conversations, attempt)
        prefixes = staged(_rebuilt_prefixes(turns, _bases(attempt), family, head_turns), "prefixes")
        same = ("digest", "before0", "before1")
        nodes = staged(
            prefixes.groupBy(*NODE).agg(
                F.min("conv_id").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.max("length").alias("deepest"),
                F.min("before").alias("before"),
                *(F.min(name).alias(name) for name in same),
                *(F.max(name).alias(f"{name}_too") for name in same),
            ),
            "nodes",
        )
        # Equal parents and equal last turns: by induction from the root the whole sequences are equal.
        if nodes.where(" or ".join(f"{name} != {name}_too" for name in same)).isEmpty():
            return prefixes, nodes


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the id pieces of each node, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, _, ids in batch.itertuples(index=False):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of conversations that end there; ids come in bounded pieces."""
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda one: one.cast("string"))
    return (
        prefixes.where("depth = length")
        .groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
        .agg(F.concat_ws(",", ids).alias("ids"))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "piece")
        .mapInPandas(_hashed_ids, "depth long, f0 long, f1 long, ends_sha256 string")
    )


def conversation_tree(conversations: DataFrame, family: int = FAMILY, head_turns: int = HEAD_TURNS) -> DataFrame:
    """One row per different start of the rebuilt conversations, the empty one included.

    A conversation c takes its first h turns from conversation c - c mod
    ``family``, h being the CRC-32 of its id modulo ``head_turns``, and goes on
    with its own turns after its first h. Turns are ordered by ``turn`` (null
    first), then role and text; repeated rows are turns of their own. Null
    roles and texts are empty. Rows without a conv_id belong to no conversation
    and are left out; an empty table has no nodes.

    ``conv_id`` is the smallest conversation that starts this way and, with
    ``depth``, names the node. ``saved_tokens`` is the number of words that
    storing each node below (and including) this one only once saves.
    """
    prefixes, nodes = _nodes(conversations, family, head_turns)
    # A conversation is the smallest one in its nodes from some depth on, so sums over a subtree are
    # sums over its conversations of what lies above that depth.
    owned = nodes.groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("shared_words"), F.max(F.expr("int(deepest = depth)")).alias("leaf")
    )
    below = (
        prefixes.join(owned, "conv_id", "left")
        .groupBy(*NODE)
        .agg(
            F.sum(F.greatest(F.coalesce("shared_words", "total") - F.col("before"), F.lit(0))).alias("saved_tokens"),
            F.sum(F.coalesce("leaf", F.lit(0))).cast("long").alias("n_leaves"),
        )
    )
    above = [(F.col("depth") - 1).alias("depth"), F.col("before0").alias("f0"), F.col("before1").alias("f1")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, NODE, "left_semi").select(
        (F.col("depth") + 1).alias("depth"), F.col("f0").alias("before0"), F.col("f1").alias("before1"), F.col("conv_id").alias("parent_conv_id")
    )
    tree = (
        nodes.select(*NODE, "conv_id", "n_convs", "before0", "before1")
        .join(below, NODE)
        .join(children, NODE, "left")
        .join(_ends(prefixes), NODE, "left")
    )
    # One parent may have a large share of all nodes as children.
    return spread_join(tree, parents, ["depth", "before0", "before1"], "conv_id", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, lake_folder: str) -> DataFrame:
    """The prefix tree of the whole ``conversations`` table."""
    return conversation_tree(spark.read.parquet(f"{lake_folder}/conversations.parquet"))
