"""Session settings sized to the input.

Spark's defaults (200 shuffle partitions, 128 MB file splits) fit neither a
small test run nor a run over many terabytes.  ``tune_session`` measures the
source folder from file-system metadata (no data is read) and sets the
shuffle partition count so that each partition holds about ``target_mb`` of
input, with adaptive execution coalescing small partitions and splitting
skewed ones at run time.  Settings the cluster already fixed can be kept by
passing ``keep``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import SparkSession

DEFAULT_TARGET_MB = 256


def input_bytes(spark: SparkSession, root: str) -> int:
    """Total size of the files under ``root``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def scale_settings(total_bytes: int, cores: int, target_mb: int = DEFAULT_TARGET_MB) -> dict[str, str]:
    """Settings for a job reading ``total_bytes`` on ``cores`` task slots.

    The shuffle partition count is the input size over ``target_mb``, at
    least two waves of tasks and rounded up to a whole number of waves, so
    no partition must hold more than its share in executor memory.
    """
    if cores < 1 or target_mb < 1:
        raise ValueError("cores and target_mb must be positive")
    by_size = math.ceil(total_bytes / (target_mb * 1024 * 1024))
    partitions = max(2 * cores, by_size)
    partitions = math.ceil(partitions / cores) * cores
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{min(target_mb, 512)}m",
        "spark.sql.shuffle.partitions": str(partitions),
    }


def tune_session(
    spark: SparkSession,
    root: str,
    target_mb: int = DEFAULT_TARGET_MB,
    keep: Iterable[str] = (),
) -> dict[str, str]:
    """Apply ``scale_settings`` for the tables under ``root``; returns what was set."""
    settings = scale_settings(input_bytes(spark, root), spark.sparkContext.defaultParallelism, target_mb)
    kept = set(keep)
    applied = {k: v for k, v in settings.items() if k not in kept}
    for k, v in applied.items():
        spark.conf.set(k, v)
    return applied
