"""Jobs over the extract text that use the typed reading, or compare both profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.binning import is_finite
from voltaframe.functions.numbers import parse_number
from voltaframe.operators import positional as pos_ops
from voltaframe.operators.once import with_computed
from voltaframe.plans.typed import long_output, publish_typed, typed_results
from voltaframe.sources import extract_csv
from voltaframe.functions.binning import fixed_width_bin
from voltaframe.functions.text import quoted_field_split
from voltaframe.sources.extract_csv import is_blank
from voltaframe.sources.extract_lines import (
    BUILDING_AGE_FIELD,
    BUILDING_TYPE_FIELD,
    COMMUNITY_FIELD,
    KWH_FIELD,
    MIN_FIELDS,
    THERMS_FIELD,
    has_balanced_quotes,
    is_header_line,
    required_present,
)
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "usage_lines")


def extract_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract text read as CSV with headers, seven used columns typed."""
    return extract_csv.extract_csv_scan(_lines(spark, data_dir))


def typed_keep() -> Column:
    """True for scanned extract rows the typed profile keeps."""
    return (
        F.col("community_area_name").isNotNull()
        & F.col("building_type").isNotNull()
        & is_finite("kwh")
        & is_finite("therms")
        & is_finite("average_building_age")
    )


def typed_extract_rows(lines: DataFrame) -> DataFrame:
    """Rows of the extract kept by the typed profile, measures named kwh and therms."""
    return typed_scanned_rows(extract_csv.extract_csv_scan(lines))


def typed_scanned_rows(scanned: DataFrame) -> DataFrame:
    """Typed cleaning of scanned extract rows (from the line table or from CSV files)."""
    renamed = scanned.withColumnRenamed("total_kwh", "kwh").withColumnRenamed("total_therms", "therms")
    return renamed.filter(typed_keep())


def typed_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, input_path: str | None = None
) -> DataFrame:
    """The typed job over the extract text: CSV with headers, clean, three results.

    Also writes the three single CSVs and the typed report, and logs the
    cleaned count and the previews. ``input_path`` (CSV files, a folder or a
    glob) replaces the usage_lines table of ``data_dir`` as the input.
    """
    if input_path:
        clean = typed_scanned_rows(extract_csv.read_extract_csv_files(spark, input_path))
    else:
        clean = typed_extract_rows(_lines(spark, data_dir))
    results = typed_results(clean)
    publish_typed(spark, results, output_dir or new_run_folder(spark, "typed_job"))
    return long_output(results)


def profile_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both profiles on the same extract text, group by group, side by side."""
    return compare_profiles(_lines(spark, data_dir))


def compare_profiles(lines: DataFrame) -> DataFrame:
    """One row per (result, group_key) of either profile with both sides' rows and values.

    One scan of the text and one shuffle: every line is read both ways, emits
    up to three (result, key) entries per profile that keeps it, and a single
    grouped aggregation puts the two profiles side by side (no join).
    """
    csv = with_computed(lines, "csv", extract_csv.parse_fields())
    split = with_computed(csv, "fields", quoted_field_split("line"))
    typed_values = F.struct(
        F.col(f"csv.f{COMMUNITY_FIELD}").alias("community"),
        F.col(f"csv.f{BUILDING_TYPE_FIELD}").alias("building_type"),
        parse_number(F.col(f"csv.f{KWH_FIELD}")).alias("kwh"),
        parse_number(F.col(f"csv.f{THERMS_FIELD}")).alias("therms"),
        parse_number(F.col(f"csv.f{BUILDING_AGE_FIELD}")).alias("building_age"),
    )
    both = with_computed(with_computed(split, "t", typed_values), "p", pos_ops.parsed_fields())
    typed_kept = (
        (F.col("line_no") > 1)
        & ~is_blank()
        & F.col("t.community").isNotNull()
        & F.col("t.building_type").isNotNull()
        & is_finite("t.kwh")
        & is_finite("t.therms")
        & is_finite("t.building_age")
    )
    positional_kept = (
        ~is_header_line() & has_balanced_quotes() & (F.size("fields") >= F.lit(MIN_FIELDS)) & required_present()
    )
    checked = both.filter(F.when(positional_kept, pos_ops.parse_or_stop()).otherwise(F.lit(True)))

    def entries(profile: str, kept: Column, side: str) -> list[Column]:
        age = F.col(f"{side}.building_age")
        age_bin = F.when(is_finite(age), fixed_width_bin(age)).cast("string")

        def entry(result: str, key: Column, keep: Column) -> Column:
            return F.when(
                keep,
                F.struct(
                    F.lit(profile).alias("profile"),
                    F.lit(result).alias("result"),
                    key.alias("group_key"),
                    F.col(f"{side}.kwh").alias("kwh"),
                    F.col(f"{side}.therms").alias("therms"),
                ),
            )

        return [
            entry("community", F.col(f"{side}.community"), kept),
            entry("age_bin", age_bin, kept & age_bin.isNotNull()),
            entry("building_type", F.col(f"{side}.building_type"), kept),
        ]

    pairs = F.array(*entries("typed", typed_kept, "t"), *entries("positional", positional_kept, "p"))
    exploded = checked.select(F.explode(pairs).alias("e")).filter(F.col("e").isNotNull()).select("e.*")

    def side(profile: str, value: Column) -> Column:
        return F.when(F.col("profile") == F.lit(profile), value)

    grouped = exploded.groupBy("result", "group_key").agg(
        *(
            agg
            for profile in ("typed", "positional")
            for agg in (
                F.sum(side(profile, F.lit(1))).cast("bigint").alias(f"{profile}_rows"),
                F.sum(side(profile, F.col("kwh"))).alias(f"{profile}_kwh_sum"),
                F.sum(side(profile, F.col("therms"))).alias(f"{profile}_therms_sum"),
            )
        )
    )
    is_total = F.col("result") == F.lit("building_type")

    def value(profile: str, measure: str) -> Column:
        total = F.col(f"{profile}_{measure}_sum")
        return F.when(is_total, total).otherwise(total / F.col(f"{profile}_rows")).alias(f"{profile}_{measure}")

    return grouped.select(
        "result",
        "group_key",
        "typed_rows",
        "positional_rows",
        value("typed", "kwh"),
        value("positional", "kwh"),
        value("typed", "therms"),
        value("positional", "therms"),
    )


def extract_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: lines, header lines, blank lines, and rows each profile keeps."""
    return file_summary(_lines(spark, data_dir))


def file_summary(lines: DataFrame) -> DataFrame:
    """Load validation counts per source file in one pass and one grouped count."""
    classified = with_computed(pos_ops.classify_lines(lines), "csv", extract_csv.parse_fields())
    typed_ok = typed_line_kept(F.col("csv"))
    flags = classified.select(
        "source_file",
        is_header_line().alias("is_header"),
        (F.col("line") == F.lit("")).alias("is_blank"),
        typed_ok.alias("typed_kept"),
        F.col("reason").isNull().alias("positional_kept"),
    )

    def n(c: str) -> Column:
        return F.count_if(F.col(c)).cast("bigint")

    return flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        n("is_header").alias("header_lines"),
        n("is_blank").alias("blank_lines"),
        n("typed_kept").alias("typed_rows"),
        n("positional_kept").alias("positional_rows"),
    )


def typed_line_kept(r: Column) -> Column:
    """Whether the typed profile keeps a line, given the line parsed as CSV fields."""

    def f(i: int) -> Column:
        return r.getField(f"f{i}")

    keep = (
        (F.col("line_no") > 1)
        & ~is_blank()
        & f(COMMUNITY_FIELD).isNotNull()
        & f(BUILDING_TYPE_FIELD).isNotNull()
        & is_finite(parse_number(f(KWH_FIELD)))
        & is_finite(parse_number(f(THERMS_FIELD)))
        & is_finite(parse_number(f(BUILDING_AGE_FIELD)))
    )
    return F.coalesce(keep, F.lit(False))
