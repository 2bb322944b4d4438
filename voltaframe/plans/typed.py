"""Typed-profile queries and jobs over landed usage records.

Entry points take ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet`` folders or files, and return a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.formatting import format_magnitude as magnitude_label
from voltaframe.operators import approx as approx_ops
from voltaframe.operators import typed as ops
from voltaframe.operators.audits import MONTHS
from voltaframe.operators.grouping import (
    RESULT_AGE_BIN,
    RESULT_BUILDING_TYPE,
    RESULT_COMMUNITY,
    RESULTS,
    means_by,
    positioned_results,
    three_results,
    totals_by,
)
from voltaframe.operators.ordering import with_position
from voltaframe.operators.versions import latest_versions
from voltaframe.plans.common import cleaned_row_count, log, log_previews, run_concurrently, two_decimal_lines
from voltaframe.plans.profiles import TYPED_FOLDERS, TYPED_HEADERS, TYPED_ORDER, TYPED_REPORT, TYPED_TITLES
from voltaframe.sinks.files import write_report, write_single_csv
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "usage_records")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_clean_rows(_records(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw kWh and therms text of every usage record beside its numeric reading."""
    return ops.cast_measures(_records(spark, data_dir))


def typed_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage records kept by typed cleaning."""
    return _clean(spark, data_dir)


def typed_clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of usage records kept by typed cleaning."""
    return ops.typed_clean_row_count(_records(spark, data_dir))


def fixed_width_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean records labelled with their ten-year age bin."""
    return ops.fixed_width_bin_rows(_records(spark, data_dir))


def avg_by_community(clean: DataFrame, key: str = "community_area_name") -> DataFrame:
    """Community means with positions, highest mean kWh first."""
    means = means_by(clean, key)
    return with_position(means, [F.col("avg_kwh").desc(), F.col(key).asc()])


def typed_avg_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kWh and therms per community, highest mean kWh first."""
    out = avg_by_community(_clean(spark, data_dir))
    return out.select("community_area_name", "avg_kwh", "avg_therms", "position")


def typed_avg_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kWh and therms per ten-year building-age bin, bins ascending."""
    binned = ops.with_age_bin(_clean(spark, data_dir))
    out = with_position(means_by(binned, "age_bin"), [F.col("age_bin").asc()])
    return out.select("age_bin", "avg_kwh", "avg_therms", "position")


def totals_by_type(clean: DataFrame) -> DataFrame:
    """Building-type totals with positions, largest kWh total first."""
    totals = totals_by(clean, "building_type")
    return with_position(totals, [F.col("total_kwh").desc(), F.col("building_type").asc()])


def typed_totals_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and therms totals per building type, largest kWh total first."""
    out = totals_by_type(_clean(spark, data_dir))
    return out.select("building_type", "total_kwh", "total_therms", "position")


def typed_rejected_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Usage records typed cleaning drops, with their first failing rule.

    The rows are written to a quarantine table and returned as read back.
    """
    folder = quarantine_dir or new_run_folder(spark, "typed_rejected_rows")
    ops.typed_rejected_rows(_records(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def format_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and therms totals per building type with short K/M labels."""
    totals = totals_by(_clean(spark, data_dir), "building_type")
    return totals.select(
        "building_type",
        "total_kwh",
        "total_therms",
        magnitude_label("total_kwh").alias("kwh_label"),
        magnitude_label("total_therms").alias("therms_label"),
    )


def age_energy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between building age and kWh, and age and therms, over clean rows."""
    clean = _clean(spark, data_dir)
    # F.corr stops on a constant column in ANSI mode; this gives null.
    r = lambda a, b: F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    stats = clean.agg(
        F.count(F.lit(1)).alias("n"),
        r("average_building_age", "kwh").alias("r_kwh"),
        r("average_building_age", "therms").alias("r_therms"),
    )
    pairs = F.array(
        F.struct(F.lit("kwh").alias("measure"), F.col("r_kwh").alias("r")),
        F.struct(F.lit("therms").alias("measure"), F.col("r_therms").alias("r")),
    )
    out = stats.select("n", F.inline(pairs))
    defined = (F.col("n") >= 2) & F.col("r").isNotNull() & ~F.isnan("r")
    return out.select("measure", "n", F.when(defined, F.col("r")).alias("pearson_r"))


def latest_record_versions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current version per record id (the latest loaded), written as a table."""
    folder = table_dir or new_run_folder(spark, "latest_record_versions")
    latest_versions(_records(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder).select(
        "record_id",
        "loaded_at",
        "versions",
        "community_area_name",
        "building_type",
        "total_kwh",
        "total_therms",
        "total_population",
        "average_building_age",
    )


def typed_avg_by_community_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community means over typed clean rows of the latest version of each record."""
    needed = [
        "community_area_name",
        "building_type",
        "total_kwh",
        "total_therms",
        "total_population",
        "average_building_age",
    ]
    latest = latest_versions(_records(spark, data_dir), needed)
    clean = ops.typed_clean_rows(latest)
    grouped = clean.groupBy("community_area_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("kwh").alias("avg_kwh"),
        F.avg("therms").alias("avg_therms"),
    )
    out = with_position(grouped, [F.col("avg_kwh").desc(), F.col("community_area_name").asc()])
    return out.select("community_area_name", "rows", "avg_kwh", "avg_therms", "position")


def typed_results(clean: DataFrame) -> DataFrame:
    """The three typed results in long form, each row with its position."""
    long = three_results(clean, "community_area_name", "building_type", "average_building_age")
    return positioned_results(long, TYPED_ORDER)


def publish_typed(spark: SparkSession, results: DataFrame, output_dir: str) -> None:
    """Write the typed CSVs and report, and log the cleaned count and previews."""
    lines = two_decimal_lines(results, with_population=False)

    def csv_writer(result: str):
        key = "age_bin" if result == RESULT_AGE_BIN else "group_key"
        return lambda: write_single_csv(
            results.filter(F.col("result") == result),
            f"{output_dir}/{TYPED_FOLDERS[result]}",
            TYPED_HEADERS[result],
            [key, "kwh", "therms"],
        )

    actions = [csv_writer(r) for r in RESULTS]
    actions.append(lambda: write_report(spark, typed_sections(lines), f"{output_dir}/{TYPED_REPORT}"))
    actions.append(lambda: log.info("typed profile: %d cleaned rows", cleaned_row_count(results)))
    actions.append(lambda: log_previews(lines, "typed"))
    run_concurrently(actions)


def typed_sections(lines: DataFrame) -> Sequence[tuple[str, str, DataFrame]]:
    """Title, header and lines of the three typed report sections."""
    return [
        (TYPED_TITLES[r], ",".join(TYPED_HEADERS[r]), lines.filter(F.col("result") == r))
        for r in (RESULT_COMMUNITY, RESULT_AGE_BIN, RESULT_BUILDING_TYPE)
    ]


def long_output(results: DataFrame) -> DataFrame:
    """The typed results as (result, group_key, position, kwh, therms)."""
    key = F.when(F.col("result") == RESULT_AGE_BIN, F.col("age_bin").cast("string")).otherwise(F.col("group_key"))
    return results.select("result", key.alias("group_key"), "position", "kwh", "therms")


def typed_job_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The typed job over landed records: three results, CSVs, report and previews."""
    results = typed_results(_clean(spark, data_dir).filter(ops.finite_measures()))
    publish_typed(spark, results, output_dir or new_run_folder(spark, "typed_job_records"))
    return long_output(results)


def approx_distinct_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct community names per building type and overall."""
    return approx_ops.approx_distinct_communities(_clean(spark, data_dir))


def approx_median_kwh_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median kWh per community (rank error well under 1%)."""
    return approx_ops.approx_median_by(_clean(spark, data_dir), "community_area_name").select(
        "community_area_name", "rows", "median_kwh"
    )


def approx_kwh_quantiles_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th kWh percentiles per building type."""
    return approx_ops.approx_quantiles_by(_clean(spark, data_dir), "building_type").select(
        "building_type", "p", "rows", "kwh"
    )


def use_per_capita(clean: DataFrame) -> DataFrame:
    """Per community: kWh and therms per resident over clean rows with a known population.

    Population is summed per row, as in the building-type totals. Communities
    whose known population sums to zero get null ratios.
    """
    known = clean.filter(F.col("total_population").isNotNull())
    grouped = known.groupBy("community_area_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_population").alias("population"),
        F.sum("kwh").alias("kwh"),
        F.sum("therms").alias("therms"),
    )
    positive = F.col("population") > 0
    return grouped.select(
        "community_area_name",
        "rows",
        "population",
        F.when(positive, F.col("kwh") / F.col("population")).alias("kwh_per_capita"),
        F.when(positive, F.col("therms") / F.col("population")).alias("therms_per_capita"),
    )


def community_use_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and therms per resident per community, highest kWh per resident first."""
    out = with_position(
        use_per_capita(_clean(spark, data_dir)),
        [F.col("kwh_per_capita").desc_nulls_last(), F.col("community_area_name").asc()],
    )
    return out.select(
        "community_area_name", "rows", "population", "kwh_per_capita", "therms_per_capita", "position"
    )


def monthly_profile(clean: DataFrame, key: str = "building_type") -> DataFrame:
    """Mean monthly kWh and therms per key and month (1-12) over clean rows.

    Each row is expanded into its twelve months before a map-side combined
    aggregation; a missing monthly reading leaves that month's mean alone.
    """
    months = F.array(
        *(
            F.struct(
                F.lit(i + 1).alias("month"),
                F.col(f"kwh_{m}").alias("month_kwh"),
                F.col(f"therm_{m}").alias("month_therms"),
            )
            for i, m in enumerate(MONTHS)
        )
    )
    expanded = clean.select(key, F.inline(months))
    return expanded.groupBy(key, "month").agg(
        F.count("month_kwh").alias("kwh_readings"),
        F.avg("month_kwh").alias("avg_kwh"),
        F.count("month_therms").alias("therms_readings"),
        F.avg("month_therms").alias("avg_therms"),
    )


def monthly_use_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal load: mean monthly kWh and therms per building type over typed clean records."""
    records = _records(spark, data_dir)
    monthly = [f"kwh_{m}" for m in MONTHS] + [f"therm_{m}" for m in MONTHS]
    clean = ops.typed_clean_rows_with(records, monthly)
    return monthly_profile(clean).select(
        "building_type",
        F.col("month").cast("int").alias("month"),
        "kwh_readings",
        "avg_kwh",
        "therms_readings",
        "avg_therms",
    )
