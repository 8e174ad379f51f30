"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A grouped prefix join.  If two sets are similar enough, and both are sorted by
the same order, they share an element among the first few of each: their
prefixes.  With rare elements first, only near copies do.  Documents with
identical prefixes and sizes form one group, pairs of groups are filtered by
their sizes, and the members of the pairs that remain are compared exactly.

To keep the order's counts small, only documents with an equal part take part:
sets dealt to more parts than they can differ in are equal in one of them.  The
parts' digests are counted once; those that repeat are then looked for in the
texts through a filter, so that few have to be moved again.  The elements of
the documents that remain are counted in the same way.

Components need no link between documents that others connect.  So every
document is first compared with the first one of its group and with that of one
central group that shares a prefix element, and afterwards only pairs that this
has not connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.bit_filter import bit_filter, may_hold
from featurelab.llm.components import connected_components
from featurelab.llm.storage import stored
from featurelab.llm.words import mix, shingles, slices, word_hashes

WIDTH = 3
PERCENT = 90
#: 64-bit numbers of a prefix's sketch, a power of 2.  A sketch is as long for any text.
SKETCH = 4


def _size_limits(largest: int, percent: int) -> np.ndarray:
    """Where classes of sizes begin, so that similar sets are in the same class or in neighbouring ones."""
    limits = [1]
    while limits[-1] <= largest:
        limits.append(limits[-1] * 100 // percent + 1)
    limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


def _part_digests(values: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the parts of each set, and where each set's digests start (with the end).

    Elements are dealt to parts by their hash.  There are more parts than
    similar sets of the size class can have different elements, so they are
    equal in one part at least.  If a set has elements in more parts than that,
    one of these is equal, and its empty parts, which many sets share, are left
    out.  A set is dealt for its own class and for the next.
    """
    size = np.diff(starts)
    limits = _size_limits(int(size.max(initial=0)), percent)
    found = []
    for step in (0, 1):
        largest = limits[np.searchsorted(limits, size, side="right") + step] - 1
        apart = 2 * largest * (100 - percent) // (100 + percent)
        parts = np.where(size > 0, apart + (apart + 15) // 20 + 1, 0)
        base = np.concatenate([[0], np.cumsum(parts)])
        at = np.repeat(base[:-1], size) + (values % np.repeat(np.maximum(parts, 1), size).astype(np.uint64)).astype(np.int64)
        mixed = mix(values)
        # Sums of 32-bit numbers are exact in doubles.
        low, high = (np.bincount(at, weights=half, minlength=base[-1]).astype(np.uint64) for half in (mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32)))
        number = np.arange(base[-1]) - np.repeat(base[:-1], parts)
        place = np.repeat(largest, parts).astype(np.uint64) << np.uint64(32) | number.astype(np.uint64)
        filled, owner = np.bincount(at, minlength=base[-1]) > 0, np.repeat(np.arange(size.size), parts)
        kept = filled | (np.bincount(owner[filled], minlength=size.size) <= apart)[owner]
        found.append((np.bincount(owner[kept], minlength=size.size), mix(low ^ mix(high ^ mix(place)))[kept]))
    (own, first), (more, second) = found
    owner = np.concatenate([np.repeat(np.arange(size.size), own), np.repeat(np.arange(size.size), more)])
    return np.concatenate([first, second])[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(own + more)])


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, sorted in each, and where each text's start (with the end)."""
    grams, starts = shingles(*word_hashes(batch.column("text")), width)
    own = [np.unique(grams[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
    return np.concatenate([np.zeros(0, np.uint64), *own]), np.concatenate([[0], np.cumsum([x.size for x in own])]).astype(np.int64)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """For each document its set's size and a 128-bit digest of the set."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, starts = _sets(batch, width)
            size = np.diff(starts)
            digests = [np.add.reduceat(np.append(mix(values ^ np.uint64(salt)), np.uint64(0)), starts[:-1]) for salt in (1, 2)]
            columns = [pa.array(np.where(size > 0, d, 0).view(np.int64)) for d in digests]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(size), *columns], ["doc", "size", "key1", "key2"])

    return texts.mapInArrow(summarise, "doc long, size long, key1 long, key2 long")


def _chosen(batches: Iterator[pa.RecordBatch], docs: Broadcast) -> Iterator[pa.RecordBatch]:
    """Slices of the documents that the filter lets pass."""
    for batch in slices(batches, "text"):
        yield batch.filter(pa.array(may_hold(docs.value, batch.column("doc").to_numpy())))


def _parts(texts: DataFrame, width: int, percent: int, docs: Broadcast, repeated: Broadcast | None = None) -> DataFrame:
    """The digests of the parts of the documents that ``docs`` lets pass; with ``repeated``, only those that it lets pass."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, docs):
            digests, starts = _part_digests(*_sets(batch, width), percent)
            owner = np.repeat(batch.column("doc").to_numpy(), np.diff(starts))
            if repeated is not None:
                kept = may_hold(repeated.value, digests)
                digests, owner = digests[kept], owner[kept]
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(digests.view(np.int64))], ["doc", "part"])

    return texts.mapInArrow(deal, "doc long, part long")


def _elements(texts: DataFrame, width: int, docs: Broadcast) -> DataFrame:
    """The whole set of each document that ``docs`` lets pass."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, docs):
            yield pa.RecordBatch.from_arrays([batch.column("doc"), _lists(*_sets(batch, width))], ["doc", "elements"])

    return texts.mapInArrow(collect, "doc long, elements array<long>")


def _held(elements: DataFrame, held: Broadcast) -> DataFrame:
    """The rows whose element ``held`` lets pass, so that a join needn't move those that only one document has."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(held.value, batch.column("element").to_numpy())))

    return elements.mapInArrow(choose, "doc long, element long")


def _may_link(percent: int, a: str = "a", b: str = "b") -> Column:
    """Whether two sets can be similar, by their sizes and their numbers of elements that other documents have."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    enough = F.least(f"{a}.common", f"{b}.common") * (100 + percent) >= percent * (size_a + size_b)
    return enough & (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))


def _sketch(elements: str) -> list[Column]:
    """``SKETCH`` columns of 64 bits, each bit telling whether an odd number of the elements fall on it."""
    lane, bit = f"(x >> 6) & {SKETCH - 1}", "shiftleft(1L, cast(x & 63 as int))"
    return [F.expr(f"aggregate({elements}, 0L, (bits, x) -> if(({lane}) = {k}, bits ^ {bit}, bits))").alias(f"bits{k}") for k in range(SKETCH)]


def _most_shared(a: str, b: str) -> Column:
    """At least as many elements as two prefixes share: each bit that differs takes an element that only one of them has."""
    differing = sum((F.bit_count(F.col(f"{a}.bits{k}").bitwiseXOR(F.col(f"{b}.bits{k}"))) for k in range(SKETCH)), F.lit(0))
    return F.floor((F.col(f"{a}.length") + F.col(f"{b}.length") - differing) / 2)


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose sets are similar enough."""
    side = lambda name: members.select(F.col("doc").alias(name), F.struct("size", "common", "elements").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link(percent, "a_set", "b_set"))
    shared = F.size(F.array_intersect("a_set.elements", "b_set.elements"))
    return both.where(shared * (100 + percent) >= percent * (F.col("a_set.size") + F.col("b_set.size"))).select("a", "b")


def _near_copies(texts: DataFrame, summaries: DataFrame, width: int, percent: int) -> DataFrame:
    """Of each set one document, if it can be similar to another set: its size, the elements that other
    documents have, the rarest first, and the group of those with an equal prefix and size."""
    first = summaries.where("size > 0").groupBy("key1", "key2", "size").agg(F.min("doc").alias("doc")).select("doc")
    first = stored(first, "first")
    firsts = bit_filter(first, "doc")
    repeated = _parts(texts, width, percent, firsts).groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    repeated = stored(repeated, "repeated")
    parts = _parts(texts, width, percent, firsts, bit_filter(repeated, "part"))
    possible = stored(parts.join(repeated, "part", "left_semi").select("doc").distinct(), "possible")

    sets = stored(_elements(texts, width, bit_filter(possible, "doc")), "elements")
    elements = sets.select("doc", F.explode("elements").alias("element"))
    counts = stored(elements.groupBy("element").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "counts")
    common = _held(elements, bit_filter(counts, "element")).join(counts, "element").groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("common"))
    own = common.join(sets.select("doc", F.size("elements").cast("long").alias("size")), "doc").select("doc", "size", F.size("common").alias("common"), F.col("common.element").alias("elements"))
    # Elements that no other document has come first in the order, so the prefix holds only what room they leave.
    room = F.floor(F.col("size") * (100 - percent) / 100) + 1 - (F.col("size") - F.col("common"))
    own = own.where(room > 0).join(first, "doc", "left_semi").withColumn("prefix", F.slice("elements", 1, room.cast("int")))
    group = F.struct(F.xxhash64("prefix", "size", "common"), F.xxhash64(F.lit(1), "size", "prefix"))
    return stored(own.withColumn("group", group), "near-copies")


def _central_links(members: DataFrame, percent: int) -> DataFrame:
    """Verified links of each document with the central one of its group's prefix, and with the first of its group."""
    groups = members.groupBy("group").agg(*[F.min_by(c, "doc").alias(c) for c in ("size", "common", "prefix")], F.min("doc").alias("doc"))
    postings = groups.select("group", F.struct("size", "common", "doc").alias("a"), F.explode("prefix").alias("element"))
    unique = F.col("a.size") - F.col("a.common")
    centres = postings.groupBy("element").agg(F.min_by("a", F.struct(unique, "a.doc")).alias("b"))
    met = postings.join(centres, "element").where(_may_link(percent)).groupBy("group", F.col("b.doc").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    chosen = met.groupBy("group").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    centres = chosen.unionByName(groups.select("group", F.col("doc").alias("b"))).distinct()
    pairs = members.select("group", F.col("doc").alias("a")).join(centres, "group").where("a != b").select("a", "b")
    return stored(_verified(pairs, members, percent), "central-links")


def _other_links(members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Verified links between documents that ``links`` does not connect."""
    labels = connected_components(links).select(F.col("id").alias("doc"), F.col("component").alias("label"))
    labelled = members.join(labels, "doc", "left").withColumn("label", F.coalesce("label", "doc"))
    labelled = stored(labelled.select("doc", "group", "size", "common", "prefix", "label"), "labels")

    one = F.when(F.min("label") == F.max("label"), F.min("label"))
    groups = labelled.groupBy("group").agg(F.first("size").alias("size"), F.first("common").alias("common"), F.first("prefix").alias("prefix"), one.alias("label"))
    facts = F.struct("group", "size", "common", "label", F.size("prefix").alias("length"), *_sketch("prefix"))
    postings = groups.select("prefix", facts.alias("a")).select(F.explode("prefix").alias("element"), "a")
    by_label = postings.groupBy("element", F.col("a.label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    main = by_label.groupBy("element").agg(F.max_by("label", F.when(F.col("label").isNotNull(), F.struct("n", "label"))).alias("main"), F.count(F.lit(1)).alias("labels"), F.count("label").alias("known"))
    # What is not connected with most of an element's groups meets all of them; the others need not meet.
    open_elements = main.where("labels > 1 or known = 0").select("element", "main")
    apart = postings.join(open_elements, "element").where("a.label is null or not a.label <=> main").select("element", "a")
    meeting = apart.join(postings.select("element", F.col("a").alias("b")), "element")
    meeting = meeting.where(_may_link(percent) & (F.col("a.label").isNull() | ~F.col("a.label").eqNullSafe(F.col("b.label"))))
    # Beyond the prefix that ends first in the order, two sets can share only what is left of that set.
    most = _most_shared("a", "b") + F.greatest(*[F.col(f"{x}.common") - F.col(f"{x}.length") for x in "ab"])
    meeting = meeting.where(most * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size")))
    first = F.col("a.group") <= F.col("b.group")
    pairs = meeting.select(F.when(first, F.col("a.group")).otherwise(F.col("b.group")).alias("g"), F.when(first, F.col("b.group")).otherwise(F.col("a.group")).alias("h")).distinct()

    side = lambda group, doc: labelled.select(F.col("group").alias(group), F.col("doc").alias(doc), F.col("label").alias(f"{doc}_label"))
    expanded = pairs.join(side("g", "a"), "g").join(side("h", "b"), "h").where("a != b and a_label != b_label")
    return _verified(expanded.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), members, percent)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    A document's set holds its distinct runs of ``width`` words, or all words
    as one run if there are fewer.  Two documents link if their sets' Jaccard
    similarity is at least ``percent`` hundredths, and ``component_id`` is the
    smallest id that links lead to.  Texts without words, null ones included,
    link with nothing.  Ids must be whole numbers, unique and not null.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    summaries = stored(_summaries(texts, width), "summaries")
    members = _near_copies(texts, summaries, width, percent)
    central = _central_links(members, percent)
    components = connected_components(central.unionByName(_other_links(members, central, percent)))

    keys = ["key1", "key2", "size"]
    classes = summaries.where("size > 0").groupBy(*keys).agg(F.min("doc").alias("id"))
    classes = classes.join(components, "id", "left").select(*keys, F.coalesce("component", "id").alias("component"))
    return summaries.join(classes, keys, "left").select(
        F.col("doc").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
