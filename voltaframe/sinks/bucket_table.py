"""Tables in hash buckets, of which a merge rewrites only those that it touches.

A key's hash decides its bucket, so all rows of a key lie in one. Each merge writes the
touched buckets to a folder of its own and then, as its commit, a list that says for every
bucket which folder holds its current rows. Files of other buckets stay where and as they
are; a merge that was stopped has no list and is ignored. Nothing is overwritten, so
readers of an earlier list are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.storage import is_complete_output, list_children

# For a table of up to some ten GB; a larger one takes more, so that a bucket fits a task.
BUCKETS = 32
LIST_SCHEMA = "bucket int, folder string"


def merges(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the complete merges, oldest first."""
    return [
        f"{table_dir}/{m}" for m in list_children(spark, table_dir)
        if m.startswith("merge=") and is_complete_output(spark, f"{table_dir}/{m}/buckets")
    ]


def bucket_folders(spark: SparkSession, table_dir: str) -> dict[int, str | None]:
    """For every bucket the folder of its rows within the table, None for an empty one."""
    done = merges(spark, table_dir)
    return {r.bucket: r.folder for r in spark.read.parquet(f"{done[-1]}/buckets").collect()} if done else {}


def _read(spark: SparkSession, table_dir: str, folders: Sequence[str | None], schema) -> DataFrame:
    filled = [f"{table_dir}/{f}" for f in folders if f]
    return spark.read.schema(schema).parquet(*filled) if filled else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The current rows of all buckets."""
    return _read(spark, table_dir, list(bucket_folders(spark, table_dir).values()), schema)


def new_merge_folder(spark: SparkSession, table_dir: str) -> str:
    """The folder of the next merge, in which a job can keep further tables of its own."""
    done = merges(spark, table_dir)
    number = int(done[-1].rsplit("merge=", 1)[1].split("-")[0]) + 1 if done else 1
    return f"{table_dir}/merge={number:09d}-{uuid.uuid4().hex[:8]}"


def merge_rows(
    new: DataFrame, table_dir: str, folder: str, key: Sequence[str], combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> None:
    """Merge rows into the table, as ``folder``, and commit.

    ``combine`` gets the current rows of the touched buckets together with the new rows,
    whose columns it must keep. ``new`` is read twice. The first merge sets the number of
    buckets.
    """
    spark = new.sparkSession
    current = bucket_folders(spark, table_dir) or dict.fromkeys(range(buckets))
    bucket = F.pmod(F.xxhash64(*key), F.lit(len(current))).cast("int")
    touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]
    if touched:
        old = _read(spark, table_dir, [current[b] for b in touched], new.schema)
        merged = combine(old.unionByName(new)).withColumn("bucket", bucket)
        merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{folder}/rows")
        current |= {b: f"{folder.rsplit('/', 1)[1]}/rows/bucket={b}" for b in touched}
    spark.createDataFrame(list(current.items()), LIST_SCHEMA).coalesce(1).write.parquet(f"{folder}/buckets")
