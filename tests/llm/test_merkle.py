"""Merkle manifests against trees built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from featurelab.llm import merkle
from featurelab.llm.merkle import folded_root, manifest, proof_digest, record_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings from the bottom to the top."""
    level, at, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, i in enumerate(at):
            siblings[k] += [level[i ^ 1]] if (i ^ 1) < len(level) else []
            at[k] = i // 2
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


def by_hand(rows):
    groups = {}
    for key, group, digest in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, d in groups[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    return sorted(
        [(k, g, d, trees[g][0], root, sha(*below, *above)) for g, above in zip(names, upper) for (k, d), below in zip(groups[g], trees[g][1])], key=str
    )


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_trees_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 2**levels)
    sizes = {None: 5, "": 1, "de": 17, "en": 70, "é": 4, "z": 16, "🙂": 33}
    rows = [(i * 7 - 90, g, sha(str(i), str(g))) for g, n in sizes.items() for i in range(n)]
    rows += [(3, "en", sha("twice")), (3, "en", sha("twice")), (None, "de", sha("no key"))]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, lang string, digest string").withColumn("tree", F.lit(0)).repartition(5)
    out = manifest(df, "lang", "id")
    got = out.select("id", "lang", "digest", "subroot", "root", proof_digest(F.col("path")), (folded_root(F.col("digest"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert all(r.ok for r in got)
    assert sorted((tuple(r)[:6] for r in got), key=str) == by_hand(rows)


def test_one_record_is_its_own_root_and_none_gives_none(spark):
    one = manifest(spark.createDataFrame([(1, None, sha("a"))], "id long, lang string, digest string"), "lang", "id").collect()
    assert [(r.subroot, r.root, r.path) for r in one] == [(sha("a"), sha("a"), [])]
    assert manifest(spark.createDataFrame([], "id long, lang string, digest string"), "lang", "id").count() == 0


def test_record_digests_tell_values_and_nulls_apart(spark):
    df = spark.createDataFrame([(1, "é", None), (1, None, "é"), (12, "", ":-")], "a long, b string, c string")
    got = [r[0] for r in df.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("1:1", "2:é", "-"), sha("1:1", "-", "2:é"), sha("2:12", "0:", "2::-")]
