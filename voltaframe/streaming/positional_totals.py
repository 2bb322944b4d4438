"""Per-type population, kWh and therms totals of the positional profile, kept current
as extract lines arrive.

A line counts only when it holds no header marker: a line equals some header
line exactly when it holds the marker, so the rule needs no memory of headers
seen so far and holds whenever a header arrives. A measure that does not parse
stops the stream, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaframe.operators.grouping import totals_by
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.sources.tables import table_path
from voltaframe.storage import new_run_folder
from voltaframe.streaming.common import latest_result, run_to_end, stream_table

RESULT_SCHEMA = "building_type string, total_population double, total_kwh double, total_therms double"


def type_totals(lines: DataFrame) -> DataFrame:
    """Population, kWh and therms totals per type over positional clean lines."""
    return totals_by(positional_clean_rows(lines), "building_type", population="population")


def run_type_totals(
    spark: SparkSession, source: str, state_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all extract-line files under ``source`` now available; return the totals."""
    lines = stream_table(spark, source, max_files_per_trigger)
    run_to_end(type_totals(lines), output_dir, f"{state_dir}/checkpoint", "positional_type_totals")
    return latest_result(spark, output_dir, RESULT_SCHEMA).select(
        "building_type", "total_population", "total_kwh", "total_therms"
    )


def streaming_positional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the usage_lines table through the positional type totals."""
    root = new_run_folder(spark, "stream_positional_totals")
    return run_type_totals(spark, table_path(data_dir, "usage_lines"), root, f"{root}/result")
