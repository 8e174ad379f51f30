"""Broadcasts and groupings whose memory doesn't grow with the data.

A side is broadcast only after its row count is checked: dimension-sized
inputs (schools, clusters, calendar periods) are broadcast so the large side
is not shuffled on a skewed key; beyond the limit the join falls back to a
shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
#: Rows that a task groups when hardly any share a key.
ROWS_GROUPED_AT_ONCE = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows (a limit pushed into the
    scan), so a large frame is never counted in full just to learn that it
    is large.  Nothing is cached: the frames checked here are dimension
    tables, cheap to read again, and a long-running stream that checks them
    every micro-batch holds no growing set of cached blocks.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def group_rare_repeats(df: DataFrame, *keys: str, within: str | None = None, rows: int = ROWS_GROUPED_AT_ONCE) -> GroupedData:
    """``groupBy`` of a stored table by keys that few rows share.

    Grouping each input split before the shuffle would hold nearly all rows of
    the split in memory and save nothing.  So rows are dealt by key first, about
    ``rows`` to a task; counting a stored table reads only its metadata.
    ``within`` names one of the keys to deal by, so that groupings can share a shuffle.
    """
    parts = df.count() // rows + 1
    return df.repartition(parts, *([within] if within else keys)).groupBy(*keys)
