"""Text operators on columns named like their own, repeated ids and many repeated lines; rows built here are made up."""

import random

from pyspark.sql import functions as F

from featurelab.llm.decontamination import find_contamination
from featurelab.llm.line_dedup import dedup_lines
from featurelab.llm.packing import pack
from featurelab.llm.url_filters import Rule, filter_urls

OWN_NAMES = ["cut", "_lines", "lines", "doc", "row", "window", "_first", "first", "rank", "size", "part", "judged", "a.b"]
DOCS = "doc_id long, text string"


def same_with_extra_columns(operator, df):
    """Whether ``operator`` gives the same rows with further columns, and gives those back unchanged."""
    extra = df.withColumns({name: F.lit(k) for k, name in enumerate(OWN_NAMES)})
    plain, wide = operator(df), operator(extra)
    rows = sorted(map(tuple, wide.select(*plain.columns, *[f"`{name}`" for name in OWN_NAMES]).collect()), key=repr)
    return rows == sorted([(*r, *range(len(OWN_NAMES))) for r in plain.collect()], key=repr) and rows


def test_columns_may_be_named_like_helpers(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "x\na\nb\nc"), (3, None)], DOCS)
    assert same_with_extra_columns(dedup_lines, docs)
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string")
    assert same_with_extra_columns(lambda df: filter_urls(df, [Rule("com", "/", "block")]), pages)
    pieces = spark.createDataFrame([(k, k % 5 + 1) for k in range(40)], "id long, length long")
    assert same_with_extra_columns(lambda df: pack(df, ["id"], capacity=8), pieces)


def test_rows_of_one_id_count_as_one_document(spark):
    item = " ".join(f"w{k}" for k in range(24))
    words = item.split()
    docs = [(1, item), (1, item), (2, " ".join(words[:14])), (2, " ".join(words[:14])), (3, " ".join(words[:13]))]
    found = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item), (7, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1.0)]


def brute_force(rows, width=3):
    """Each text without the lines that some repeated window covers, by looking at every pair of windows."""
    seen, covered = {}, {i: set() for i, _ in rows}
    for i, text in rows:
        lines = text.split("\n")
        for k in range(len(lines) - width + 1):
            window = tuple(line.strip(" ") for line in lines[k : k + width])
            if not any(window):
                continue
            if window not in seen:
                seen[window] = (i, k)
                continue
            first, at = seen[window]
            covered[i].update(n for n in range(k, k + width) if first != i or n >= at + width)
    return {i: "\n".join(line for n, line in enumerate(text.split("\n")) if n not in covered[i]) for i, text in rows}


def test_line_dedup_equals_a_look_at_every_pair_of_windows(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b", " b ", "c", ""]) for _ in range(rng.randrange(1, 14)))) for i in range(80)]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == brute_force(rows)
