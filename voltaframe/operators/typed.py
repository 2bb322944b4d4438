"""Typed profile over landed usage records.

Measures arrive as text; they are read with the number grammar of
:mod:`voltaframe.functions.numbers`, and a row is kept when it has a community,
a building type, a finite age, and kWh and therms that are numbers. Text such as
'1e400' reads as infinite, which is a number; jobs that need finite measures filter
with :func:`finite_measures`. Keys are kept exactly as stored: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.binning import fixed_width_bin, is_finite, is_number
from voltaframe.functions.numbers import parse_number
from voltaframe.operators.once import with_computed

CLEAN_COLUMNS = [
    "record_id",
    "loaded_at",
    "community_area_name",
    "building_type",
    "kwh",
    "therms",
    "total_population",
    "average_building_age",
]


def cast_measures(records: DataFrame) -> DataFrame:
    """Raw kWh and therms text beside their numeric reading (unreadable text -> null)."""
    return records.select(
        "record_id",
        "loaded_at",
        "total_kwh",
        parse_number("total_kwh").alias("kwh"),
        "total_therms",
        parse_number("total_therms").alias("therms"),
    )


def _with_measures(records: DataFrame) -> DataFrame:
    """Records with kwh and therms read once per row (filters test them several times)."""
    measures = F.struct(parse_number("total_kwh").alias("kwh"), parse_number("total_therms").alias("therms"))
    return with_computed(records, "__m", measures).select("*", "__m.kwh", "__m.therms").drop("__m")


def rejection_reason() -> Column:
    """The first typed-cleaning rule a row breaks, or null when it is kept."""
    return (
        F.when(F.col("community_area_name").isNull(), F.lit("missing_community"))
        .when(F.col("building_type").isNull(), F.lit("missing_type"))
        .when(~is_number("kwh"), F.lit("bad_kwh"))
        .when(~is_number("therms"), F.lit("bad_therms"))
        .when(~is_finite("average_building_age"), F.lit("bad_age"))
    )


def keep_condition() -> Column:
    """True for rows typed cleaning keeps (needs the kwh and therms columns)."""
    return (
        F.col("community_area_name").isNotNull()
        & F.col("building_type").isNotNull()
        & F.col("average_building_age").isNotNull()
        & is_finite("average_building_age")
        & is_number("kwh")
        & is_number("therms")
    )


def finite_measures() -> Column:
    """True for clean rows whose kWh and therms are finite."""
    return is_finite("kwh") & is_finite("therms")


def typed_clean_rows(records: DataFrame) -> DataFrame:
    """Rows of usage records kept by typed cleaning, with numeric kWh and therms.

    The explicit ``isNotNull`` tests reach the Parquet scan as pushed filters.
    """
    return _with_measures(records).filter(keep_condition()).select(*CLEAN_COLUMNS)


def typed_clean_rows_with(records: DataFrame, extra: list[str]) -> DataFrame:
    """Typed clean rows carrying further source columns (monthly readings, say)."""
    return _with_measures(records).filter(keep_condition()).select(*CLEAN_COLUMNS, *extra)


def typed_clean_row_count(records: DataFrame) -> DataFrame:
    """One row: the number of usage records typed cleaning keeps."""
    return typed_clean_rows(records).agg(F.count(F.lit(1)).alias("rows"))


def typed_rejected_rows(records: DataFrame) -> DataFrame:
    """Rows typed cleaning drops, each with the first reason; together with the kept
    rows they cover every input row exactly once."""
    return (
        _with_measures(records)
        .withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("record_id", "loaded_at", "reason", "total_kwh", "total_therms")
    )


def with_age_bin(clean: DataFrame) -> DataFrame:
    """Clean rows labelled with the lower edge of their ten-year age bin."""
    return clean.withColumn("age_bin", fixed_width_bin("average_building_age"))


def fixed_width_bin_rows(records: DataFrame) -> DataFrame:
    """Each typed clean row labelled with the lower edge of its ten-year age bin."""
    return with_age_bin(typed_clean_rows(records)).select(
        "record_id", "loaded_at", "average_building_age", "age_bin"
    )
