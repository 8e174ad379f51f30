"""The conversation trie against one built turn by turn; all chat turns are made up for the tests."""

import hashlib
import random

from featurelab.llm.prefix_trie import ends_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def by_hand(talks):
    """The nodes of a trie over lists of (role, text), from all prefixes."""
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        out.append((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), children, sum(n not in inner for n in below), saved, digest))
    return sorted(out, key=str)


def trie_rows(spark, rows, ids=None):
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), ids and spark.createDataFrame(ids, "conv_id long"))
    nodes = trie.nodes.join(ends_digests(trie.ends), "node", "left")
    got = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "digest").collect()
    return sorted(map(tuple, got), key=str)


def test_nodes_equal_a_trie_built_by_hand(spark):
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["", "é🙂", "hello"])) for _ in range(rng.randrange(1, 7))] for c in range(150)}
    talks |= {20_000 * k + 7: [("user", "again"), ("assistant", "and again")] for k in range(1, 5)}
    rows = [(c, None if t == 0 else t, r or None, x or None, "x") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    assert trie_rows(spark, rows) == by_hand(talks)


def test_conversations_without_turns_end_at_the_root(spark):
    talks = {5: [("user", "hi")], 3: [], 9: []}
    assert trie_rows(spark, [(5, 1, "user", "hi", None)], [(5,), (3,), (9,), (9,)]) == by_hand(talks)


def test_role_and_text_are_told_apart_and_repeated_rows_are_turns(spark):
    rows = [(1, 1, "ab", "c", None), (2, 1, "a", "bc", None), (3, 1, "a", "bc", None), (3, 1, "a", "bc", None)]
    assert trie_rows(spark, rows) == by_hand({1: [("ab", "c")], 2: [("a", "bc")], 3: [("a", "bc"), ("a", "bc")]})


def test_no_conversations_give_no_nodes(spark):
    assert trie_rows(spark, []) == []
