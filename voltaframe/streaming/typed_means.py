"""Mean kWh and therms per community, kept current as usage records arrive.

State is a count and two sums per community (bounded by the number of
communities, not by the rows), so late rows and corrections simply add in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.operators.typed import typed_clean_rows
from voltaframe.sources.tables import table_path
from voltaframe.storage import new_run_folder
from voltaframe.streaming.common import latest_result, run_to_end, stream_table

RESULT_SCHEMA = "community_area_name string, rows bigint, avg_kwh double, avg_therms double"


def community_means(records: DataFrame) -> DataFrame:
    """Rows and mean kWh and therms per community over typed clean records."""
    clean = typed_clean_rows(records)
    return clean.groupBy("community_area_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("kwh").alias("avg_kwh"),
        F.avg("therms").alias("avg_therms"),
    )


def run_community_means(
    spark: SparkSession, source: str, state_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all usage-record files under ``source`` now available; return the result.

    Rerunning with the same ``state_dir`` and ``output_dir`` picks up only new
    files: every row counts once across stops and restarts.
    """
    records = stream_table(spark, source, max_files_per_trigger)
    run_to_end(community_means(records), output_dir, f"{state_dir}/checkpoint", "typed_community_means")
    return latest_result(spark, output_dir, RESULT_SCHEMA)


def streaming_typed_avg_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the usage_records table through the community means."""
    root = new_run_folder(spark, "stream_typed_means")
    return run_community_means(spark, table_path(data_dir, "usage_records"), root, f"{root}/result")
