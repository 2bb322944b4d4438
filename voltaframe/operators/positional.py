"""Positional profile: fields by index from the extract text, parsed strictly.

A kept line whose kWh, therms, population or age field does not parse stops
the query, as the profile promises. The check sits in a filter so that it runs
even when a later step needs none of the parsed columns (a row count, say).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.binning import fixed_width_bin, is_finite
from voltaframe.functions.numbers import parse_number
from voltaframe.operators.once import with_computed
from voltaframe.sources.extract_lines import (
    BUILDING_TYPE_FIELD,
    COMMUNITY_FIELD,
    MEASURE_FIELDS,
    MIN_FIELDS,
    has_balanced_quotes,
    is_header_line,
    quoted_field_split,
    required_present,
    split_fields,
    wide_enough,
)


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def parsed_fields() -> Column:
    """Keys as stored and the four measures read as numbers, as one struct."""
    return F.struct(
        _field(COMMUNITY_FIELD).alias("community"),
        _field(BUILDING_TYPE_FIELD).alias("building_type"),
        *(parse_number(_field(i)).alias(name) for name, i in MEASURE_FIELDS.items()),
    )


def parse_or_stop() -> Column:
    """True when every measure of struct ``p`` parsed; otherwise the query stops
    naming the field and the line."""
    bad = F.lit(None).cast("string")
    for name, i in reversed(list(MEASURE_FIELDS.items())):
        bad = F.when(F.col(f"p.{name}").isNull(), F.lit(f"{name} field {i}")).otherwise(bad)
    return F.when(bad.isNull(), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("positional profile: "),
                bad,
                F.lit(" does not parse as a number in line "),
                F.col("line_id").cast("string"),
            )
        )
    )


def positional_clean_rows(lines: DataFrame) -> DataFrame:
    """Lines kept by the positional profile with keys as stored and parsed measures.

    The parse check is a filter, so it runs even when a later step needs none
    of the parsed columns (a row count, say).
    """
    kept = split_fields(lines).filter(wide_enough() & required_present())
    parsed = with_computed(kept, "p", parsed_fields()).filter(parse_or_stop())
    extra = [c for c in ("source_file", "line_no") if c in lines.columns]
    return parsed.select("line_id", "p.*", *extra)


def positional_clean_row_count(lines: DataFrame) -> DataFrame:
    """One row: the number of positional clean rows (stops like the rows do)."""
    return positional_clean_rows(lines).agg(F.count(F.lit(1)).alias("rows"))


def with_age_bin(rows: DataFrame, age: str = "building_age") -> DataFrame:
    """Rows with a finite age, labelled with their ten-year bin."""
    return rows.filter(is_finite(age)).withColumn("age_bin", fixed_width_bin(age))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with the first reason the positional profile does not use it.

    reason is null for lines that become positional clean rows. Nothing raises:
    this is the quarantine view of the same rules.
    """
    split = with_computed(lines, "fields", quoted_field_split("line"))
    field_count = F.size("fields").cast("int")
    parses = F.lit(True)
    for i in MEASURE_FIELDS.values():
        parses = parses & parse_number(_field(i)).isNotNull()
    header = is_header_line()
    balanced = has_balanced_quotes()
    reason = (
        F.when(header, F.lit("header"))
        .when(~balanced, F.lit("unbalanced_quotes"))
        .when(field_count < F.lit(MIN_FIELDS), F.lit("too_few_fields"))
        .when(~required_present(), F.lit("missing_required"))
        .when(~parses, F.lit("not_numeric"))
    )
    return split.withColumn("reason", reason).withColumn(
        "field_count", F.when(~header & balanced, field_count)
    )


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Lines the positional profile does not use, each with its first failing rule."""
    return classify_lines(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "reason", "field_count"
    )
