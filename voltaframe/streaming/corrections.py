"""A log of corrected records, kept while usage records arrive in any order.

The state of a record is the set of its versions. A version that arrives late changes two
lines of the log: its own, and that of the version after it, whose previous version it now
is. The lines of a record are written again whenever it arrives, and the last writing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.numbers import parse_number
from voltaframe.sources.tables import table_path
from voltaframe.storage import new_run_folder
from voltaframe.streaming.common import finished_batches, run_to_end, stream_table

VALUES = ["community_area_name", "total_kwh", "total_therms"]
LOG = "record_id bigint, loaded_at timestamp, previous_loaded_at timestamp, community_area_name string, kwh_change double, therms_change double"


def corrections(records: DataFrame) -> DataFrame:
    """Log lines of the records that arrive, one per version except the earliest."""
    # Measures stay text in the state, which tells a missing one from 'NaN'.
    version = F.struct("loaded_at", *VALUES)
    held = records.groupBy("record_id").agg(F.sort_array(F.collect_set(version)).alias("versions")).filter(F.size("versions") > 1)
    pair = lambda i: F.struct(F.get("versions", i).alias("this"), F.get("versions", i - 1).alias("previous"))
    lines = held.select("record_id", F.inline(F.transform(F.sequence(F.lit(1), F.size("versions") - 1), pair)))
    change = lambda c: parse_number(F.col(f"this.{c}")) - parse_number(F.col(f"previous.{c}"))
    return lines.filter("this.loaded_at > previous.loaded_at").select(
        "record_id",
        "this.loaded_at",
        F.col("previous.loaded_at").alias("previous_loaded_at"),
        "this.community_area_name",
        change("total_kwh").alias("kwh_change"),
        change("total_therms").alias("therms_change"),
    )


def run_corrections(
    spark: SparkSession, source: str, state_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all record files under ``source`` now available; return the log so far.

    Rerunning with the same folders goes on where the last run stopped.
    """
    records = stream_table(spark, source, max_files_per_trigger)
    run_to_end(corrections(records), output_dir, f"{state_dir}/checkpoint", "record_corrections", mode="update")
    batches = finished_batches(spark, output_dir)
    if not batches:
        return spark.createDataFrame([], LOG)
    written = spark.read.schema(LOG).parquet(*(f"{output_dir}/{b}" for b in batches))
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)", 1)
    rest = [c for c in written.columns if c not in ("record_id", "loaded_at")]
    last = written.select("*", batch.alias("batch")).groupBy("record_id", "loaded_at").agg(F.max_by(F.struct(*rest), "batch").alias("line"))
    return last.select("record_id", "loaded_at", "line.*")


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later version of a usage record with the change it makes to kWh and therms."""
    root = new_run_folder(spark, "record_corrections")
    return run_corrections(spark, table_path(data_dir, "usage_records"), root, f"{root}/log")
