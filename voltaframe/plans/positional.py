"""Positional-profile queries and jobs over the raw extract text (usage_lines).

Entry points take ``(spark, data_dir)`` and return a DataFrame. A kept line
whose measure field does not parse stops every query built on the clean rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.operators import positional as ops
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
from voltaframe.plans.common import cleaned_row_count, log, log_previews, run_concurrently, two_decimal_lines
from voltaframe.plans.profiles import (
    POSITIONAL_HEADERS,
    POSITIONAL_NAMES,
    POSITIONAL_ORDER,
    POSITIONAL_REPORT,
    POSITIONAL_TITLES,
)
from voltaframe.sinks.files import read_text_lines, write_formatted_csv, write_report, write_text_parts
from voltaframe.sources import extract_lines as lines_src
from voltaframe.sources.tables import load_table, table_path
from voltaframe.storage import input_state, new_run_folder, path_exists

# Folder beside the outputs that tells what input they come from.
INPUT_RECORD = "_input"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "usage_lines")


def header_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines of the extract wherever they occur."""
    return lines_src.header_line_filter(_lines(spark, data_dir))


def subtract_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines other than header lines, repeated data lines kept."""
    return lines_src.subtract_header_lines(_lines(spark, data_dir)).select("line_id", "line")


def quoted_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines split at commas outside quotes, quotes kept, trailing empties dropped."""
    return lines_src.quoted_field_split_table(_lines(spark, data_dir))


def min_width_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines with at least 67 fields."""
    return lines_src.min_width_filter(_lines(spark, data_dir))


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-enough lines whose six used fields are non-empty."""
    return lines_src.required_fields_filter(_lines(spark, data_dir))


def positional_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept by the positional profile with keys as stored and parsed measures."""
    return ops.positional_clean_rows(_lines(spark, data_dir)).select(
        "line_id", "community", "building_type", "kwh", "therms", "population", "building_age"
    )


def positional_clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of positional clean rows."""
    return ops.positional_clean_row_count(_lines(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.positional_clean_rows(_lines(spark, data_dir))


def positional_avg_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kWh and therms per community field as stored, names descending."""
    means = means_by(_clean(spark, data_dir), "community")
    out = with_position(means, [F.col("community").desc()])
    return out.select("community", "avg_kwh", "avg_therms", "position")


def positional_avg_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kWh and therms per ten-year bin of finite ages, bins ascending."""
    binned = ops.with_age_bin(_clean(spark, data_dir))
    out = with_position(means_by(binned, "age_bin"), [F.col("age_bin").asc()])
    return out.select("age_bin", "avg_kwh", "avg_therms", "position")


def positional_totals_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, kWh and therms totals per building type field, types ascending."""
    totals = totals_by(_clean(spark, data_dir), "building_type", population="population")
    out = with_position(totals, [F.col("building_type").asc()])
    return out.select("building_type", "total_population", "total_kwh", "total_therms", "position")


def positional_results(clean: DataFrame) -> DataFrame:
    """The three positional results in long form, each row with its position."""
    long = three_results(clean, "community", "building_type", "building_age", population="population")
    return positioned_results(long, POSITIONAL_ORDER)


def long_output(results: DataFrame) -> DataFrame:
    """The positional results as (result, group_key, position, population, kwh, therms)."""
    key = F.when(F.col("result") == RESULT_AGE_BIN, F.col("age_bin").cast("string")).otherwise(F.col("group_key"))
    return results.select("result", key.alias("group_key"), "position", "population", "kwh", "therms")


def positional_sections(lines: DataFrame) -> Sequence[tuple[str, str, DataFrame]]:
    """Title, header and lines of the three positional report sections."""
    return [
        (POSITIONAL_TITLES[r], ",".join(POSITIONAL_HEADERS[r]), lines.filter(F.col("result") == r))
        for r in (RESULT_COMMUNITY, RESULT_AGE_BIN, RESULT_BUILDING_TYPE)
    ]


def publish_positional(
    spark: SparkSession,
    results: DataFrame,
    output_dir: str,
    skip: Sequence[str] = (),
    state: DataFrame | None = None,
) -> list[str]:
    """Write part folders, CSV files and the report; returns the outputs written.

    Part folders refuse to overwrite: if one exists, nothing is written at all.
    Names listed in ``skip`` (outputs a previous run completed) are left alone.
    ``state`` tells what input the results come from; it is recorded before them.
    The independent writes run as concurrent Spark jobs.
    """
    taken = [
        POSITIONAL_NAMES[r]
        for r in RESULTS
        if POSITIONAL_NAMES[r] not in skip and path_exists(spark, f"{output_dir}/{POSITIONAL_NAMES[r]}")
    ]
    if taken:
        raise FileExistsError(f"output folders already exist under {output_dir}: {', '.join(taken)}")
    if state is not None:
        state.write.mode("overwrite").parquet(f"{output_dir}/{INPUT_RECORD}")
    lines = two_decimal_lines(results, with_population=True)
    writes: list[tuple[str, object]] = []
    for r in RESULTS:
        name = POSITIONAL_NAMES[r]
        mine = lines.filter(F.col("result") == r)
        writes.append((name, lambda mine=mine, name=name: write_text_parts(mine, f"{output_dir}/{name}")))
        writes.append(
            (
                f"{name}.csv",
                lambda mine=mine, name=name, r=r: write_formatted_csv(
                    mine, f"{output_dir}/{name}.csv", POSITIONAL_HEADERS[r]
                ),
            )
        )
    writes.append(
        (POSITIONAL_REPORT, lambda: write_report(spark, positional_sections(lines), f"{output_dir}/{POSITIONAL_REPORT}"))
    )
    todo = [(name, action) for name, action in writes if name not in skip]
    reports = [
        lambda: log.info("positional profile: %d cleaned rows", cleaned_row_count(results)),
        lambda: log_previews(lines, "positional"),
    ]
    run_concurrently([action for _, action in todo] + reports)
    return [name for name, _ in todo]


def input_lines(spark: SparkSession, path: str) -> DataFrame:
    """A path ending in .parquet read as a line table, anything else as extract text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return lines_src.read_extract_text_files(spark, path)


def run_positional_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_path: str | None = None,
) -> tuple[DataFrame, str]:
    """The positional job: clean, aggregate, write every output; returns (results, folder).

    ``input_path`` (see :func:`input_lines`) defaults to the usage_lines table of
    ``data_dir``, ``output_dir`` to a fresh folder under the shared root.
    """
    path = input_path or table_path(data_dir, "usage_lines")
    folder = output_dir or new_run_folder(spark, "positional_job")
    results = positional_results(ops.positional_clean_rows(input_lines(spark, path)))
    publish_positional(spark, results, folder, state=input_state(spark, path))
    return results, folder


def positional_job(
    spark: SparkSession, data_dir: str, input_path: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Positional job over the extract text; returns the three results in long form."""
    results, _ = run_positional_job(spark, data_dir, output_dir, input_path)
    return long_output(results)


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional result rows rendered as the two-decimal lines of the result files."""
    results = positional_results(_clean(spark, data_dir))
    return two_decimal_lines(results, with_population=True)


def write_text_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each positional result as headerless part files and read them back."""
    folder = new_run_folder(spark, "write_text_parts")
    lines = format_fixed(spark, data_dir)
    out = []
    for r in RESULTS:
        name = POSITIONAL_NAMES[r]
        write_text_parts(lines.filter(F.col("result") == r), f"{folder}/{name}")
        out.append(read_text_lines(spark, f"{folder}/{name}").select(F.lit(name).alias("folder"), "line_no", "line"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def write_formatted_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each positional result as one two-decimal CSV and read the files back."""
    folder = new_run_folder(spark, "write_formatted_csv")
    lines = format_fixed(spark, data_dir)
    out = []
    for r in RESULTS:
        name = f"{POSITIONAL_NAMES[r]}.csv"
        write_formatted_csv(lines.filter(F.col("result") == r), f"{folder}/{name}", POSITIONAL_HEADERS[r])
        out.append(read_text_lines(spark, f"{folder}/{name}").select(F.lit(name).alias("file_name"), "line_no", "line"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def malformed_line_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines the positional profile does not use, with the first failing rule.

    Written to a quarantine folder and returned as read back.
    """
    folder = quarantine_dir or new_run_folder(spark, "malformed_lines")
    ops.malformed_line_report(_lines(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
