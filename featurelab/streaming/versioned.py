"""Current-state tables maintained by ``foreachBatch``.

Each micro-batch writes the complete new state as version ``v=<batch id>``.
A replayed batch (after a failure between writing and committing the batch)
rewrites the same version from the same inputs, so it is idempotent; readers
take the newest version whose write completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class VersionedTable:
    """A table stored as one complete Parquet version per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/v={batch_id:012d}"

    def versions(self) -> list[int]:
        """Batch ids of completed versions, ascending."""
        return self._completed("v=")

    def _completed(self, prefix: str) -> list[int]:
        """Ids of the folders ``<prefix><id>`` whose write committed, ascending."""
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                done = jvm.org.apache.hadoop.fs.Path(st.getPath(), _SUCCESS)
                if fs.exists(done):
                    out.append(int(name[len(prefix):]))
        return sorted(out)

    def latest_before(self, batch_id: int) -> int | None:
        older = [v for v in self.versions() if v < batch_id]
        return older[-1] if older else None

    def read_version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(batch_id))

    def read_before(self, batch_id: int) -> DataFrame | None:
        v = self.latest_before(batch_id)
        return None if v is None else self.read_version(v)

    def read_current(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            raise FileNotFoundError(f"no completed version under {self.path}")
        return self.read_version(vs[-1])

    def write(self, df: DataFrame, batch_id: int, key: str | None = None) -> None:
        """Write the complete state of ``batch_id`` (replacing a partial earlier attempt)."""
        if key is not None:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartition(n, key).sortWithinPartitions(key)
        df.write.mode("overwrite").parquet(self.version_path(batch_id))
