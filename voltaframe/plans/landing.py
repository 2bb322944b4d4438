"""Landing the extract text files into a typed table, each file exactly once.

A landing run takes the files not yet recorded in the ledger, parses all their
lines in one Spark job and writes them as a new batch folder; only then does it
write the batch's ledger entry (the list of files it landed). Readers see a
batch only when its ledger entry is complete, so a stop at any point leaves
either a whole batch or an ignored one whose files are landed again by the
next run. Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaframe.sources.extract_csv import SCAN_COLUMNS, extract_csv_scan
from voltaframe.sources.tables import load_table
from voltaframe.storage import is_complete_output, list_children, new_run_folder

LANDED_SCHEMA = (
    "source_file string, line_no int, community_area_name string, census_block bigint, "
    "building_type string, total_kwh double, total_therms double, total_population double, "
    "average_building_age double"
)


def _committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    ledger = f"{table_dir}/ledger"
    return [
        b for b in list_children(spark, ledger)
        if b.startswith("batch=") and is_complete_output(spark, f"{ledger}/{b}")
    ]


def landed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files recorded as landed by committed batches."""
    batches = _committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], "source_file string")
    return spark.read.parquet(*(f"{table_dir}/ledger/{b}" for b in batches)).select("source_file")


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed table: rows of committed batches only."""
    batches = _committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.parquet(*(f"{table_dir}/data/{b}" for b in batches)).select(*SCAN_COLUMNS)


def land_pending_files(spark: SparkSession, lines: DataFrame, table_dir: str) -> int:
    """Land every file of ``lines`` not landed yet as one batch; returns the files landed.

    The first run lands everything without joining the text to the file list;
    later runs keep only the lines of pending files (a semi-join that adaptive
    execution broadcasts while the file list is small).
    """
    files = lines.select("source_file").distinct()
    first_run = not _committed_batches(spark, table_dir)
    if first_run:
        pending = files.checkpoint(eager=True)
        todo = lines
    else:
        pending = files.join(landed_files(spark, table_dir), "source_file", "left_anti").checkpoint(eager=True)
        todo = lines.join(pending, "source_file", "left_semi")
    count = pending.count()
    if count == 0:
        return 0
    batch = f"batch={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    rows = extract_csv_scan(todo)
    rows.write.mode("errorifexists").parquet(f"{table_dir}/data/{batch}")
    pending.write.mode("errorifexists").parquet(f"{table_dir}/ledger/{batch}")
    return count


def land_extract_files(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land the usage_lines files into a typed table and read the table back."""
    folder = table_dir or new_run_folder(spark, "landed_extract")
    land_pending_files(spark, load_table(spark, data_dir, "usage_lines"), folder)
    return read_landed(spark, folder)
