"""Removal of passages of lines that occurred before.

Every three consecutive lines form a window.  A window whose lines stand, in
the same order, at an earlier place of the corpus is a repeat, and the lines
that repeats cover are cut.  Places are ordered by document id, then by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _windows(lines: Column, width: int) -> Column:
    """A 128-bit digest for the window that starts at each line; null if all of its lines are blank."""

    def digest(i: Column) -> Column:
        window = F.transform(F.slice(lines, i + 1, width), lambda line: F.trim(line))
        text = F.array_join(window, "\n")
        return F.when(F.length(text) >= width, F.unhex(F.md5(text)))

    return F.when(F.size(lines) >= width, F.transform(F.sequence(F.lit(0), F.size(lines) - width), digest))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """All rows of ``docs`` with repeated lines cut from ``text``, and the counts ``n_lines`` and ``removed_lines``.

    Lines end at a line feed and compare without the blanks around them.  A
    window's first occurrence is no repeat, but loses the lines that it shares
    with a repeat of another window.
    Texts of fewer than ``width`` lines and null texts stay as they are; a null
    text has no lines.  ``doc_id`` must be unique and not null.  Columns of the
    input named like the two counts are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "removed_lines")]
    lines = docs.select(F.col(doc_id).alias("doc"), F.split(text, "\n", -1).alias("lines"))
    places = (
        lines.select("doc", F.posexplode(_windows(F.col("lines"), width)).alias("line", "window"))
        .where("window is not null")
    )
    first = (
        places.groupBy("window")
        .agg(F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("window", "first")
    )
    repeats = places.join(first, "window").where("doc != first.doc or line != first.line")
    own = F.when(F.col("doc") == F.col("first.doc"), F.col("first.line") + width).otherwise(0)
    covered = repeats.select("doc", F.explode(F.sequence(F.greatest("line", own), F.col("line") + width - 1)).alias("line"))
    cut = covered.groupBy("doc").agg(F.collect_set("line").alias("cut"))

    # The input's columns stay inside a struct, so that none can clash with those made here.
    parts = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(doc_id).alias("doc"))
    lines = F.split(F.col("row")[text], "\n", -1)
    joined = parts.join(cut, "doc", "left")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut"))
    rest = F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[F.when(F.col("cut").isNull(), F.col("row")[c]).otherwise(rest).alias(c) if c == text else F.col("row")[c].alias(c) for c in kept],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).alias("removed_lines"),
    )
