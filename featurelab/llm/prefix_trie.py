"""The trie of conversations: which openings they share, and what is said after them.

A node stands for the first turns of one or more conversations.  Conversations
of equal turns are first collapsed into one sequence with a weight and the list
of those that end there.  Sequences that no other one continues are the leaves,
and every node's figures are sums over the sequences that run through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored

#: The node before any turn.
ROOT = "0-0"
#: A list of ends holds ids of at most so many numbers in a row.
ENDS_TOGETHER = 10_000


class Trie(NamedTuple):
    """``nodes``, one row each, and ``ends``, which conversations end at a node, in one or more ascending lists."""

    nodes: DataFrame
    ends: DataFrame


def _key(*halves: Column) -> Column:
    return F.concat_ws("-", *[F.hex(half) for half in halves])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``node`` and ``parent``, and ``rest``, the characters of this and all later turns of the conversation.

    A node's name combines hashes of its turns and their positions, 128 bits in all.
    """
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "digest")
    whole = Window.partitionBy("conv")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    own = [F.xxhash64(F.lit(seed), "depth", "digest") for seed in (0, 1)]
    turns = turns.select("*", own[0].alias("a"), own[1].alias("b"))
    return turns.select(
        "*",
        F.bit_xor("a").over(so_far).alias("to_a"),
        F.bit_xor("b").over(so_far).alias("to_b"),
        (F.sum("chars").over(whole) - F.sum("chars").over(so_far) + F.col("chars")).alias("rest"),
        (F.col("depth") == F.count(F.lit(1)).over(whole)).alias("last"),
    ).select(
        "conv",
        "depth",
        _key(F.col("to_a"), F.col("to_b")).alias("node"),
        _key(F.col("to_a").bitwiseXOR(F.col("a")), F.col("to_b").bitwiseXOR(F.col("b"))).alias("parent"),
        "rest",
        "last",
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, of one row per turn.

    Turns follow each other by ``turn``, null first; where that is equal, in a
    fixed order of their content.  A null role or text counts as empty, and
    repeated rows are repeated turns.  ``conversations`` may name conversations
    that have no turn; these end at the root.  Conversation ids are whole
    numbers and never null.

    ``nodes`` has ``node``, its ``depth`` in turns, ``conv_id`` (the least of the
    conversations that start with it, whose first ``depth`` turns it stands for),
    the same of its parent as ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), and
    ``saved_chars``: how many characters of its and all later turns need not be
    stored again, as their nodes are shared.  ``ends`` has ``node``, ``part`` and
    ``conv_ids``; parts ascend like the ids in them.  No conversations give no nodes.
    """
    said = turns.select(
        F.col(conv_id).cast("long").alias("conv"),
        F.col(turn).alias("turn"),
        F.md5(F.concat(F.md5(F.coalesce(role, F.lit(""))), F.coalesce(text, F.lit("")))).alias("digest"),
        F.length(F.coalesce(text, F.lit(""))).cast("long").alias("chars"),
    )
    prefixes = stored(_prefixes(said), "prefixes")

    ends = prefixes.where("last").select("conv", "node")
    if conversations is not None:
        named = conversations.select(F.col(conv_id).cast("long").alias("conv")).distinct()
        ends = ends.unionByName(named.join(ends, "conv", "left_anti").select("conv", F.lit(ROOT).alias("node")))
    ends = stored(ends, "ends")
    sequences = ends.groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.min("conv").alias("conv"))

    # One conversation stands for each sequence; every sequence also passes the root.
    steps = prefixes.select("conv", "depth", "node", "parent", "rest").join(sequences.select("conv", "weight"), "conv")
    at_root = sequences.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "weight")
    totals = prefixes.where("depth = 1").select("conv", "rest")
    at_root = at_root.join(totals, "conv", "left").withColumn("rest", F.coalesce("rest", F.lit(0)))
    steps = stored(steps.unionByName(at_root), "steps")

    continued = steps.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv", F.lit(1).alias("leaf"))
    # A node's text is counted for the sequence of its least conversation. From the first
    # node that is a sequence's own, all later ones are too, so their characters are one sum.
    owners = steps.groupBy("node").agg(F.min(F.struct("conv", "rest")).alias("owner"))
    own = owners.groupBy("owner.conv").agg(F.max("owner.rest").alias("own"))
    facts = sequences.select("conv").join(leaves, "conv", "left").join(own, "conv", "left").fillna(0, ["leaf", "own"])

    nodes = steps.join(facts, "conv").groupBy("node").agg(
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.min("conv").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest") - F.least("rest", "own")).alias("saved_chars"),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, "parent", "left").join(children.withColumnRenamed("parent", "node"), "node", "left")
    lists = ends.groupBy("node", F.floor(F.col("conv") / ENDS_TOGETHER).alias("part")).agg(F.sort_array(F.collect_list("conv")).alias("conv_ids"))
    return Trie(
        nodes.select("node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_chars"),
        lists,
    )


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: the SHA-256 in hex of the decimal ids that end there, ascending and joined by commas.

    Each list goes through the hash in turn, so no node's ids are held at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in range(2)], ["node", "digest"])

    texts = ends.select("node", "part", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(run, "node string, digest string")
