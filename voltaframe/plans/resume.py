"""Rerunning the positional job after a stop, without redoing finished outputs.

A rerun keeps the outputs that an earlier run finished from the same input and writes
the others. What a stopped run left half-written, and all outputs of another input, are
moved aside under a new name, never deleted. New outputs are written inside a fresh
attempt folder and moved to their final names once Spark has committed them; the attempt
folder, then empty, is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaframe.operators.positional import positional_clean_rows
from voltaframe.plans.positional import INPUT_RECORD, input_lines, positional_results, publish_positional
from voltaframe.plans.profiles import POSITIONAL_NAMES, POSITIONAL_REPORT, RESULTS
from voltaframe.sources.tables import table_path
from voltaframe.storage import input_state, is_complete_output, list_children, path_exists, remove_own_empty_folder, rename

STATUS_SCHEMA = "output string, status string"

# Start of the names of outputs that were moved aside.
ASIDE = "_aside-"


def positional_outputs() -> list[str]:
    """Names of everything the positional job writes under its output folder."""
    names = []
    for r in RESULTS:
        names += [POSITIONAL_NAMES[r], f"{POSITIONAL_NAMES[r]}.csv"]
    return names + [POSITIONAL_REPORT]


def resume_positional_job(
    spark: SparkSession, data_dir: str, output_dir: str, input_path: str | None = None
) -> DataFrame:
    """Complete the positional job's outputs under ``output_dir``.

    Takes the input of the job itself. Returns one row per output: 'kept' when a
    previous run finished it from this input, 'written' when this run produced it.
    """
    path = input_path or table_path(data_dir, "usage_lines")
    state, record = input_state(spark, path), f"{output_dir}/{INPUT_RECORD}"
    same = is_complete_output(spark, record) and spark.read.parquet(record).first() == state.first()
    run, kept = uuid.uuid4().hex[:12], []
    for name in [*positional_outputs(), INPUT_RECORD]:
        final = f"{output_dir}/{name}"
        if same and is_complete_output(spark, final):
            kept.append(name)
        elif path_exists(spark, final):
            _move(spark, final, f"{output_dir}/{ASIDE}{run}-{name}")
    if not same:
        state.write.parquet(record)
    status = [(n, "kept") for n in kept if n != INPUT_RECORD]
    if len(status) < len(positional_outputs()):
        attempt = f"{output_dir}/_attempt-{run}"
        results = positional_results(positional_clean_rows(input_lines(spark, path)))
        for name in publish_positional(spark, results, attempt, skip=kept):
            _move(spark, f"{attempt}/{name}", f"{output_dir}/{name}")
            status.append((name, "written"))
        remove_own_empty_folder(spark, attempt)
    return spark.createDataFrame(status, STATUS_SCHEMA)


def _move(spark: SparkSession, source: str, target: str) -> None:
    if not rename(spark, source, target):
        raise RuntimeError(f"could not move {source} to {target}")


def stale_attempts(spark: SparkSession, output_dir: str) -> list[str]:
    """What stopped runs left behind: attempt folders and outputs moved aside."""
    return [c for c in list_children(spark, output_dir) if c.startswith(("_attempt-", ASIDE))]
