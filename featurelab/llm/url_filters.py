"""Allow and block rules for URLs, matched through a trie.

The trie's upper levels are host labels from the last to the first, its lower
levels whole path segments.  It is built once from the rules, a list that its
caller holds in memory, and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass
class Node:
    children: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    #: Rules that end in this node's next segment: its first characters and the rule.
    ends: list[tuple[str, Rule]] = field(default_factory=list)


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of all rules; of rules with equal host and path, block wins."""
    root = Node()
    for rule in sorted(rules, key=lambda r: r.verdict != "block"):
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.children.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *segments, rest = rule.path.split("/")
        for segment in segments:
            node = node.children.setdefault(segment, Node())
        if all(rest != known for known, _ in node.ends):
            node.ends.append((rest, rule))
    return root


def _longest_path(node: Node, path: str) -> Rule | None:
    found = None
    for segment in path.split("/"):
        fitting = [end for end in node.ends if segment.startswith(end[0])]
        if fitting:
            found = max(fitting, key=lambda end: len(end[0]))[1]
        if segment not in node.children:
            break
        node = node.children[segment]
    return found


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The fitting rule with the most host labels, and of those the longest path."""
    found, node = None, root
    for label in reversed(host.split(".")):
        if label not in node.children:
            break
        node = node.children[label]
        found = (node.paths and _longest_path(node.paths, path)) or found
    return found


def filter_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    The host is what stands between the first ``://`` and the next ``/``, ``?``
    or ``#``, in lower case (A-Z); the path follows it, up to ``?`` or ``#``.
    Both are empty where the URL is null or has no ``://``.  ``rule`` is null
    and ``verdict`` is ``default`` where no rule fits.  Columns of the input
    with one of the four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found], "verdict": [r.verdict if r else default for r in found]})

    part = lambda group: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), host.alias("host"), part(2).alias("path"))
    return split.withColumn("judged", judge("host", "path")).select("row.*", "host", "path", "judged.rule", "judged.verdict")
