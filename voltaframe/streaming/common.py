"""Running a streaming aggregate to completion and publishing its state.

Each micro-batch writes its result into a new folder named by its batch id and marks it
finished. In complete output mode that is the whole current result, and readers take the
newest finished batch; in update mode it is what the batch changed, and readers take all
of them. A batch replayed after a restart is skipped when a
finished folder for it exists, and otherwise written to a fresh folder beside
any unfinished one, so nothing is overwritten or deleted and the output is
exactly-once. Progress and aggregation state live in the query's checkpoint
location, which must sit on storage shared by the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaframe.storage import is_complete_output, list_children

BATCH_PREFIX = "batch="


def publish_batches(result: DataFrame, output_dir: str, checkpoint_dir: str, name: str, mode: str = "complete"):
    """Start the streaming query; each batch writes its result to a new folder."""
    spark = result.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{BATCH_PREFIX}{batch_id:012d}"
        if finished_batches(spark, output_dir, folder):
            return
        batch.write.mode("errorifexists").parquet(f"{output_dir}/{folder}-{uuid.uuid4().hex[:8]}")

    return (
        result.writeStream.outputMode(mode)
        .queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(result: DataFrame, output_dir: str, checkpoint_dir: str, name: str, mode: str = "complete") -> None:
    """Consume everything available now, then stop (resumes from the checkpoint)."""
    query = publish_batches(result, output_dir, checkpoint_dir, name, mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_id(folder: str) -> str:
    return folder.split("-")[0]


def finished_batches(spark: SparkSession, output_dir: str, prefix: str = BATCH_PREFIX) -> list[str]:
    """Batch folders with this prefix whose write finished (they hold Spark's completion marker)."""
    return [
        b for b in list_children(spark, output_dir)
        if b.startswith(prefix) and is_complete_output(spark, f"{output_dir}/{b}")
    ]


def latest_result(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The newest finished batch; an empty result when no batch has finished."""
    batches = [b for b in list_children(spark, output_dir) if b.startswith(BATCH_PREFIX)]
    for batch in sorted(batches, key=_batch_id, reverse=True):
        if is_complete_output(spark, f"{output_dir}/{batch}"):
            return spark.read.parquet(f"{output_dir}/{batch}")
    return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table (one Parquet file or a folder of them) as a stream of its files.

    The file source treats a plain path as a folder; a table stored as a single
    file is named through a glob that matches exactly that name, so both forms
    work and new files under a folder are picked up by later triggers.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def _as_glob(path: str) -> str:
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"

