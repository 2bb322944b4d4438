"""Audits and drivers of energy use over the current version of each usage record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.binning import is_finite
from voltaframe.operators import audits as ops
from voltaframe.operators.regression import least_squares_by
from voltaframe.operators.typed import finite_measures, typed_clean_rows_with, with_age_bin
from voltaframe.operators.versions import latest_versions
from voltaframe.plans.common import log
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder

CLEANED = [
    "community_area_name",
    "building_type",
    "total_kwh",
    "total_therms",
    "total_population",
    "average_building_age",
]

DRIVERS = {
    "building_age": "average_building_age",
    "population": "total_population",
    "stories": "average_stories",
    "floor_area": "floor_area",
}


def _current_clean(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    records = load_table(spark, data_dir, "usage_records")
    return typed_clean_rows_with(latest_versions(records, CLEANED + extra), extra).filter(finite_measures())


def high_intensity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for an energy audit: records using far more kWh per square foot than
    buildings of the same type and ten-year age bin."""
    clean = _current_clean(spark, data_dir, ["kwh_total_sqft"])
    with_area = clean.filter(is_finite("kwh_total_sqft") & (F.col("kwh_total_sqft") > 0))
    rows = with_age_bin(with_area).select(
        "record_id",
        "community_area_name",
        "building_type",
        "age_bin",
        F.try_divide("kwh", "kwh_total_sqft").alias("kwh_per_sqft"),
    )
    return ops.above_peers(rows, "kwh_per_sqft", ["building_type", "age_bin"], "record_id").select(
        "record_id", "community_area_name", "building_type", "age_bin", "kwh_per_sqft", "peers", "upper_limit"
    )


def monthly_total_mismatches(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records whose stated yearly kWh or therms disagree with the sum of their months.

    Every check is written with its outcome, split by outcome, to ``output_dir``; the
    number of each outcome per measure is logged, and the mismatches are returned.
    """
    months = [f"{prefix}_{m}" for _, prefix in ops.YEARLY_TOTALS.values() for m in ops.MONTHS]
    totals = [total for total, _ in ops.YEARLY_TOTALS.values()]
    latest = latest_versions(load_table(spark, data_dir, "usage_records"), totals + months)
    folder = output_dir or new_run_folder(spark, "monthly_total_checks")
    checks = ops.total_checks(latest)
    checks.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    written = spark.read.schema(checks.schema).parquet(folder)
    for row in written.groupBy("measure", "outcome").count().collect():
        log.info("yearly %s totals, %s: %d", row["measure"], row["outcome"], row["count"])
    return written.filter(F.col("outcome") == "mismatch").drop("outcome")


def energy_use_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How building age, population, stories and floor area together relate to kWh and
    therms: a least-squares fit per building type and measure.

    Records lacking a finite value of any term are left out of that measure's fit.
    """
    areas = ["kwh_total_sqft", "therms_total_sqft"]
    clean = _current_clean(spark, data_dir, ["average_stories", *areas])
    measures = F.array(
        *(
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("use"), F.col(f"{m}_total_sqft").alias("floor_area"))
            for m in ("kwh", "therms")
        )
    )
    rows = clean.select(
        "building_type", "average_building_age", "total_population", "average_stories", F.inline(measures)
    ).filter(is_finite("total_population") & is_finite("average_stories") & is_finite("floor_area"))
    return least_squares_by(rows, ["building_type", "measure"], "use", DRIVERS)
