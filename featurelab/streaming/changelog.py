"""Append-only change logs written by ``foreachBatch``.

Micro-batch ``b`` writes only its own changed rows, to ``v=<b>``; a replayed
batch (after a failure between writing and committing) rewrites the same
folder from the same input, so every batch lands once.  Readers take the
completed batches and reduce them to the current state, so the cost of a
batch grows with the batch, not with the table it updates.

``compact`` writes the reduced state of all batches up to one id as
``base=<id>``; readers then start from the newest base and add only the
batches after it, so reading stays proportional to the state plus the
recent changes.  Nothing is deleted: older folders stay for audit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.latest import latest_per_key
from featurelab.streaming.versioned import VersionedTable

BATCH = "__batch"


class ChangeLog(VersionedTable):
    """Per-batch change sets under one folder, read back as one table."""

    def write(self, df: DataFrame, batch_id: int, key: str | None = None) -> None:
        """Write the changes of ``batch_id``, tagged with the batch id."""
        super().write(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id, key)

    def base_path(self, batch_id: int) -> str:
        return f"{self.path}/base={batch_id:012d}"

    def bases(self) -> list[int]:
        """Batch ids of completed compactions, ascending."""
        return self._completed("base=")

    def read_changes(self, upto: int | None = None, base_before: int | None = None) -> DataFrame:
        """The newest base and every completed batch after it (up to ``upto``),
        with the batch id in ``__batch``.  ``base_before`` ignores bases at or
        after that id."""
        bases = [
            b
            for b in self.bases()
            if (upto is None or b <= upto) and (base_before is None or b < base_before)
        ]
        start = bases[-1] if bases else None
        paths = [self.base_path(start)] if start is not None else []
        paths += [
            self.version_path(v)
            for v in self.versions()
            if (start is None or v > start) and (upto is None or v <= upto)
        ]
        if not paths:
            raise FileNotFoundError(f"no completed batch under {self.path}")
        return self.spark.read.parquet(*paths)

    def compact(self, reduce: Callable[[DataFrame], DataFrame], upto: int, key: str | None = None) -> None:
        """Write the state of batches up to ``upto`` as a base.

        ``reduce`` maps change rows (with ``__batch``) to one row per key and
        must keep ``__batch``; rewriting the same base from the same batches
        gives the same rows, so a replayed compaction is harmless.
        """
        state = reduce(self.read_changes(upto=upto, base_before=upto))
        if key is not None:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            state = state.repartition(n, key).sortWithinPartitions(key)
        state.write.mode("overwrite").parquet(self.base_path(upto))

    def compact_latest(self, keys: Sequence[str], upto: int) -> None:
        """Compaction for ``read_latest``: per key, the row of the newest batch."""
        self.compact(lambda df: latest_per_key(df, list(keys), [F.col(BATCH).desc()]), upto, keys[0])

    def compact_reduced(self, reduce: Callable[[DataFrame], DataFrame], upto: int, key: str | None = None) -> None:
        """Compaction for ``read_reduced``: ``reduce`` applied to the change rows."""
        self.compact(lambda df: reduce(df.drop(BATCH)).withColumn(BATCH, F.lit(upto).cast("bigint")), upto, key)

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Current state when each batch carries whole new rows: per key, the
        row of the newest batch."""
        return latest_per_key(self.read_changes(), list(keys), [F.col(BATCH).desc()]).drop(BATCH)

    def read_reduced(self, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Current state when ``reduce`` picks each key's row by its own order
        (for example a version timestamp), whatever batch it came in."""
        return reduce(self.read_changes().drop(BATCH))
