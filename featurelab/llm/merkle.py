"""Merkle trees over a dataset's rows: one per group, and one over the groups' roots.

Every two consecutive nodes of a level, or the last one alone, are hashed into
their parent until one is left.  A node is known by the ranks of the leaves
that it covers.  A leaf meets its ancestor of each level through the ancestor's
place on that level.  Those of the ancestor's children whose ranks leave the
leaf out are the siblings that prove it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored

#: Levels that are built at once; a block has 2 to this power leaves.
LEVELS = 10
BLOCK = 2**LEVELS


def record_digest(*values: Column) -> Column:
    """SHA-256 in hex of the values as text, each with its length in bytes before it; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]).cast("binary"), 256)


def _numbers(stop: Column) -> Column:
    """The whole numbers from 0 to before ``stop``."""
    return F.when(stop > 0, F.sequence(F.lit(0), (stop - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def _height(leaves: Column) -> Column:
    """Levels above the leaves until one node is left, within a block."""
    return F.when(leaves == 1, 0).when(leaves > BLOCK, LEVELS).otherwise(F.length(F.bin(leaves - 1)))


def _hash(*digests: Column) -> Column:
    """The parent's digest: SHA-256 of the children's digests in hex; null children are left out."""
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.lower(F.hex(d)), F.lit("")) for d in digests]).cast("binary"), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``key``, ``digest``, ``record``) with ``rank`` within the tree, from 0, and ``size``, the tree's leaves."""
    order = ["tree", "key", "digest"]
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number's upper bits tell the partition, the others a row's place in it.
    placed = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "runs")
    return placed.join(runs, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "size", "digest", "record")


def _blocks(leaves: DataFrame) -> DataFrame:
    """The nodes of each block of leaves: ``levels``, from the leaves' digests up to the block's own."""

    def above(levels: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.transform(_numbers(F.ceil(F.size(last) / 2)), lambda i: _hash(F.get(last, 2 * i), F.get(last, 2 * i + 1)))

    rows = leaves.groupBy("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("rows"))
    start = F.array(F.col("rows.digest"))
    levels = F.aggregate(_numbers(_height(F.col("size"))), start, lambda levels, _: F.concat(levels, F.array(above(levels))))
    return rows.select("tree", "size", "block", levels.alias("levels"))


def _paths(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """``tree``, ``block``, ``rank``, ``record`` and ``path``, the siblings before and after on each level of the leaf's block."""
    below = blocks.select("tree", "size", "block", F.posexplode("levels").alias("below", "nodes"))
    below = below.where(F.col("below") < _height(F.col("size"))).withColumn("width", F.expr("shiftleft(1L, below)"))

    def child(i: Column) -> Column:
        first = F.col("block") * BLOCK + i * F.col("width")
        return F.struct(first.alias("first"), (first + F.col("width")).alias("end"), F.get("nodes", i).alias("digest"))

    family = lambda i: F.struct(
        F.floor((F.col("block") * BLOCK + 2 * i * F.col("width")) / (2 * F.col("width"))).alias("bucket"),
        F.filter(F.array(child(2 * i), child(2 * i + 1)), lambda c: c["digest"].isNotNull()).alias("children"),
    )
    parents = below.select("tree", (F.col("below") + 1).alias("level"), F.inline(F.transform(_numbers(F.ceil(F.size("nodes") / 2)), family)))

    climbing = leaves.select("tree", "rank", F.explode(_numbers(_height(F.col("size")))).alias("below"))
    climbing = climbing.select("tree", "rank", (F.col("below") + 1).alias("level"), F.expr("shiftright(rank, below + 1)").alias("bucket"))
    met = climbing.join(parents, ["tree", "level", "bucket"])
    before = F.get(F.filter("children", lambda c: c["end"] <= F.col("rank")), 0)["digest"]
    after = F.get(F.filter("children", lambda c: c["first"] > F.col("rank")), 0)["digest"]
    steps = met.select("tree", "rank", F.struct("level", before.alias("before"), after.alias("after")).alias("step"))

    # A leaf's own row joins its steps; whole blocks stay together, for the path above them.
    rows = steps.unionByName(leaves.select("tree", "rank", "record"), allowMissingColumns=True).withColumn("block", F.floor(F.col("rank") / BLOCK))
    found = rows.repartition("tree", "block").groupBy("tree", "block", "rank").agg(
        F.first("record", ignorenulls=True).alias("record"), F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.transform("steps", lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after")))
    return found.select("tree", "block", "rank", "record", path.alias("path"))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tree``, ``record`` and ``path`` to the tree's root for each leaf, and each tree's ``top``."""
    nodes, tiers = _ranked(leaves), []
    while True:
        blocks = stored(_blocks(nodes), "blocks")
        tiers.append(_paths(nodes, blocks))
        top = F.get(F.element_at("levels", -1), 0)
        nodes = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("digest"), F.struct(F.lit(True)).alias("record"))
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            break
    paths = tiers.pop()
    while tiers:
        upper = stored(paths.select("tree", F.col("rank").alias("block"), F.col("path").alias("upper")), "paths")
        paths = tiers.pop().join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "upper"))
    return paths.select("tree", "record", "path"), nodes.select("tree", F.col("digest").alias("top"))


def manifest(records: DataFrame, group: str, key: str, digest: str = "digest") -> DataFrame:
    """All rows and columns of ``records`` with ``subroot``, ``root`` and ``path``.

    ``digest`` holds the records' own digests in hex.  A group's leaves ascend
    by ``key``, equal keys by digest, and null keys come first.  The groups'
    subroots ascend by the bytes of the group's text, null first.  ``path`` lists
    for each level from the leaf to the root the siblings' digests ``before``
    and ``after`` the node, empty where there is none.  Repeated records are
    leaves of their own; no records give no rows.  Columns of the input named
    like the three new ones are replaced.  ``records`` is read twice and
    shuffled, so it should hold digests and keys rather than texts.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "path")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(name.alias("tree"), F.col(key).alias("key"), F.unhex(digest).alias("digest"), F.struct(*kept).alias("record"))
    found, tops = _trees(leaves)
    upper, root = _trees(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"), F.struct("tree", "top").alias("record")))
    upper = stored(upper.join(root, "tree").select("record.tree", F.col("record.top").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("upper")), "subroots")
    text = lambda c: F.lower(F.hex(c))
    step = lambda s: F.struct(*[F.coalesce(text(s[side]), F.lit("")).alias(side) for side in ("before", "after")])
    return found.join(upper, "tree").select("record.*", text("subroot").alias("subroot"), text("root").alias("root"), F.transform(F.concat("path", "upper"), step).alias("path"))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 in hex of all siblings' digests, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)
