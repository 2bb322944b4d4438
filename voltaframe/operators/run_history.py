"""How archived results develop from one analysis run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions.numbers import parse_number
from voltaframe.operators.charts import COMMUNITY_COLUMNS
from voltaframe.sources.result_files import cell, file_lines, has_columns, is_accepted


def run_changes(result_lines: DataFrame) -> DataFrame:
    """One row per run and community with the change since the run before that has it.

    A run's time is the latest ``written_at`` of its lines; ties go by run id. The last
    accepted row of a repeated community counts. A value that does not read as a number is
    null, and so is every change computed from it. The lines of a run are brought together
    once; the second shuffle holds one row per run and community.
    """
    written = F.max("written_at").over(Window.partitionBy("run_id"))
    lines = file_lines(result_lines.repartition("run_id").withColumn("run_written_at", written))
    means = (
        lines.filter(is_accepted() & has_columns(*COMMUNITY_COLUMNS))
        .select(
            "run_id",
            "run_written_at",
            cell("COMMUNITY AREA NAME").alias("community"),
            F.struct("line_no", "file_name").alias("place"),
            F.struct(
                parse_number(cell("avg_kwh"), allow_nan=False).alias("avg_kwh"),
                parse_number(cell("avg_therms"), allow_nan=False).alias("avg_therms"),
            ).alias("means"),
        )
        .groupBy("run_id", "run_written_at", "community")
        .agg(F.max_by("means", "place").alias("means"))
        .select("run_id", "run_written_at", "community", "means.*")
    )
    runs = Window.partitionBy("community").orderBy("run_written_at", "run_id")
    return means.select(
        "run_id",
        "community",
        "avg_kwh",
        "avg_therms",
        F.lag("run_id").over(runs).alias("previous_run_id"),
        (F.col("avg_kwh") - F.lag("avg_kwh").over(runs)).alias("kwh_change"),
        (F.col("avg_therms") - F.lag("avg_therms").over(runs)).alias("therms_change"),
    )
