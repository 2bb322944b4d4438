"""Session settings sized from the input, for runs on a cluster.

Most jobs here shuffle only partial aggregates, which are tiny; the shuffles
that move whole rows (current record versions, landing later batches, general
line subtraction) grow with the input. Spark's adaptive execution merges small
shuffle partitions and splits skewed ones, but it needs enough initial
partitions to work with, so the count is derived from the bytes on storage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from voltaframe.sources.tables import table_path

# Bytes of stored input per initial shuffle partition (compressed Parquet
# expands several times in memory, so this stays well below executor memory).
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def shuffle_partitions_for(total_bytes: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for a stored input size (never below the minimum)."""
    return max(MIN_SHUFFLE_PARTITIONS, -(-total_bytes // target))


def tune_for_input(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = ("usage_records", "usage_lines", "result_lines"),
) -> dict[str, str]:
    """Set shuffle partitions from the stored size of the tables and keep adaptive
    execution (partition merging and skew splitting) on; returns what was set."""
    total = sum(stored_bytes(spark, table_path(data_dir, t)) for t in tables)
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(total)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
