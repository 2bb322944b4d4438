"""Questions about usage records beyond the three results: certainty, shape, privacy, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.operators import areas, loading
from voltaframe.operators import dependencies as rules
from voltaframe.operators.as_of import last_before
from voltaframe.operators.audits import MONTHS, YEARLY_TOTALS
from voltaframe.operators.months import complete_months, shape_groups
from voltaframe.operators.resampling import mean_intervals
from voltaframe.operators.typed import finite_measures, typed_clean_rows_with
from voltaframe.operators.versions import latest_versions
from voltaframe.plans.common import log
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder

CLEANED = ["community_area_name", "building_type", "total_kwh", "total_therms", "total_population", "average_building_age"]

COMPARED = [
    "community_area_name",
    "census_block",
    "building_type",
    "building_subtype",
    "total_population",
    "total_units",
    "average_stories",
    "average_building_age",
]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "usage_records")


def _current_clean(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    return typed_clean_rows_with(latest_versions(_records(spark, data_dir), CLEANED + extra), extra)


def run_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every version of a record, the last archived run written before it was loaded."""
    versions = _records(spark, data_dir).select("record_id", "loaded_at").distinct()
    runs = load_table(spark, data_dir, "result_lines").groupBy("run_id").agg(F.max("written_at").alias("run_written_at"))
    return last_before(versions, "loaded_at", runs, "run_written_at").select("record_id", "loaded_at", "run_id", "run_written_at")


def load_period_summaries(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rows, distinct blocks and median kWh per load month and overall (month null).

    One small summary per load day is written as a table, which answers for all periods.
    """
    folder = table_dir or new_run_folder(spark, "load_day_summaries")
    loading.daily_summaries(typed_clean_rows_with(_records(spark, data_dir), ["census_block"])).write.parquet(folder)
    days = spark.read.parquet(folder)
    months = loading.summarise(days, F.trunc("day", "month").alias("month"))
    return months.unionByName(loading.summarise(days, F.lit(None).cast("date").alias("month")))


def community_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's mean kWh with the interval that holds it with 95 percent confidence."""
    clean = _current_clean(spark, data_dir, []).filter(finite_measures())
    found = mean_intervals(clean, "community_area_name", "kwh", "record_id")
    return found.withColumnRenamed("mean", "avg_kwh")


def completed_monthly_use(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Twelve months per record and measure, missing ones filled so that they add up to
    the stated yearly total; written as a table."""
    months = [f"{prefix}_{m}" for _, prefix in YEARLY_TOTALS.values() for m in MONTHS]
    totals = [total for total, _ in YEARLY_TOTALS.values()]
    latest = latest_versions(_records(spark, data_dir), ["building_type", *totals, *months]).checkpoint()
    folder = table_dir or new_run_folder(spark, "completed_monthly_use")
    complete_months(latest).write.parquet(folder)
    return spark.read.parquet(folder)


def load_shape_groups(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Records grouped by the shape of their electricity use over the year.

    The groups' numbers of records and mean monthly shares are written as a table.
    """
    months = completed_monthly_use(spark, data_dir).filter("measure = 'kwh'")
    grouped, summary = shape_groups(months)
    folder = summary_dir or new_run_folder(spark, "load_shape_groups")
    schema = "group_no int, records long, " + ", ".join(f"share_{m} double" for m in MONTHS)
    spark.createDataFrame([tuple(r) for r in summary.itertuples(index=False)], schema).write.parquet(folder)
    return grouped


def publishable_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy totals of the smallest census areas with enough accounts; logs what is withheld."""
    clean = _current_clean(spark, data_dir, ["census_block", "electricity_accounts", "gas_accounts"])
    totals, withheld = areas.publishable_totals(clean)
    log.info("area totals: %d records withheld", withheld)
    return totals


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the current records that determine others, with their exceptions."""
    return rules.column_dependencies(latest_versions(_records(spark, data_dir), COMPARED), COMPARED)
