"""Tables kept from extract files that are delivered over time.

Both tables lie in hash buckets of their readings (:mod:`voltaframe.sinks.bucket_table`): a
merge parses only files that the table lacks and rewrites only the buckets that they touch.
Each merge also lists its files and the lines it rejected. A stopped merge changes nothing,
and its files are merged by the next one. Results do not depend on the order of merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.operators.history import use_at_month_ends, with_periods
from voltaframe.sinks.bucket_table import BUCKETS, merge_rows, merges, new_merge_folder, read_table
from voltaframe.sources.deliveries import COLUMNS, delivery_rows
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder

READING = ["census_block", "building_type", "building_subtype"]
VALUES = [c for c in COLUMNS if c not in READING]
STORED = [*COLUMNS, "file_name", "delivered_at", "line_id"]


def current_readings(rows: DataFrame) -> DataFrame:
    """Per reading the row delivered last, ties by the greatest line id, taken whole."""
    rest = [c for c in STORED if c not in READING]
    last = F.max_by(F.struct(*rest), F.struct("delivered_at", "line_id"))
    return rows.groupBy(*READING).agg(last.alias("r")).select(*READING, "r.*").select(*STORED)


def reading_periods(rows: DataFrame) -> DataFrame:
    """All delivered versions of each reading with the periods in which their values held."""
    return with_periods(rows, READING, VALUES).select(*COLUMNS, "delivered_at", "line_id", "begins", "valid_to")


def _merge(lines: DataFrame, table_dir: str, shape: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame], buckets: int) -> DataFrame:
    spark = lines.sparkSession
    done = merges(spark, table_dir)
    if done:
        merged = spark.read.parquet(*(f"{m}/files" for m in done))
        lines = lines.join(merged, "file_name", "left_anti")
    rows = delivery_rows(lines).checkpoint()
    new = shape(rows.filter(F.col("reason").isNull()))
    if done and lines.isEmpty():
        return read_table(spark, table_dir, new.schema)
    folder = new_merge_folder(spark, table_dir)
    lines.select("file_name").distinct().write.parquet(f"{folder}/files")
    rejected = rows.filter(F.col("reason").isNotNull())
    rejected.select("file_name", "line_id", "line", "reason").write.parquet(f"{folder}/rejected")
    merge_rows(new, table_dir, folder, READING, combine, buckets)
    return read_table(spark, table_dir, new.schema)


def merge_new_files(lines: DataFrame, table_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the files of ``lines`` that the table lacks; returns the current readings."""
    return _merge(lines, table_dir, lambda rows: rows.select(*STORED), current_readings, buckets)


def merge_into_history(lines: DataFrame, table_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Work the files of ``lines`` that the history lacks into it, late ones included.

    Returns the table: every version of every reading, with ``begins`` and ``valid_to``.
    """
    unknown = {"begins": F.lit(None).cast("boolean"), "valid_to": F.lit(None).cast("timestamp")}
    columns = [*COLUMNS, "delivered_at", "line_id"]
    return _merge(lines, table_dir, lambda rows: rows.select(*columns).withColumns(unknown), reading_periods, buckets)


def rejected_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line that a merge into the table rejected, with its reason."""
    return spark.read.parquet(*(f"{m}/rejected" for m in merges(spark, table_dir)))


def merge_extract_deliveries(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the delivered extract files into one table with one current row per reading."""
    folder = table_dir or new_run_folder(spark, "current_readings")
    return merge_new_files(load_table(spark, data_dir, "delivery_lines"), folder).drop("line_id")


def reading_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Which values each delivered reading had from when to when.

    Periods of a reading neither overlap nor leave gaps; the last one has no ``valid_to``.
    """
    folder = table_dir or new_run_folder(spark, "reading_history")
    history = merge_into_history(load_table(spark, data_dir, "delivery_lines"), folder)
    return history.filter("begins").select(*READING, F.col("delivered_at").alias("valid_from"), "valid_to", *VALUES)


def community_use_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean use per community at each month's end, given the files delivered by then."""
    rows = delivery_rows(load_table(spark, data_dir, "delivery_lines")).filter(F.col("reason").isNull())
    return use_at_month_ends(reading_periods(rows).checkpoint())
