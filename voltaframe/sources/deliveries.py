"""Extract files delivered over time, whose columns differ from file to file.

A file's header is its first line that is neither blank nor has an odd number of double
quotes. Columns are found by header name, ignoring case, outer white space and whether
words are joined by '_' or a space. Double quotes enclose fields, protect commas and are
removed; missing and empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.numbers import parse_number, trim_whitespace
from voltaframe.functions.text import quoted_field_split
from voltaframe.operators.once import with_computed
from voltaframe.sources.extract_lines import has_balanced_quotes

TEXT_COLUMNS = ["building_type", "building_subtype", "community_area_name"]
NUMBER_COLUMNS = ["total_kwh", "total_therms", "total_population", "average_building_age"]
COLUMNS = ["census_block", *TEXT_COLUMNS, *NUMBER_COLUMNS]


def _name(c: Column) -> Column:
    return F.lower(trim_whitespace(F.replace(c, F.lit("_"), F.lit(" "))))


def _places(header: str) -> Column:
    """The index of each output column in a header's fields, -1 for a missing one."""
    names = F.transform(header, _name)
    return F.struct(*((F.array_position(names, c.replace("_", " ")) - 1).cast("int").alias(c) for c in COLUMNS))


def _digits(c: Column) -> Column:
    text = trim_whitespace(c)
    return F.when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))


def delivery_rows(lines: DataFrame) -> DataFrame:
    """Typed readings of all files, with their line and the reason a line is rejected.

    ``reason`` is null for a usable reading, else 'odd_quotes', 'bad_census_block' (also
    the reason for a header that recurs) or 'missing_building_type'. Blank lines and the
    headers give no row. The header table has one row per file.
    """
    text = lines.withColumn("text", F.regexp_replace("line", r"\r\z", ""))
    filled = text.filter(trim_whitespace("text") != F.lit(""))
    unquoted = F.transform(quoted_field_split("text"), lambda f: F.replace(f, F.lit('"'), F.lit("")))
    split = with_computed(filled, "fields", F.when(has_balanced_quotes("text"), unquoted))
    headers = (
        split.filter(F.col("fields").isNotNull())
        .groupBy("file_name")
        .agg(F.min("line_id").alias("header_id"), F.min_by("fields", "line_id").alias("header"))
        .select("file_name", "header_id", _places("header").alias("place"))
    )
    cell = lambda name: F.nullif(F.get("fields", F.col(f"place.{name}")), F.lit(""))
    rows = (
        split.join(headers, "file_name", "left")
        .filter(F.col("header_id").isNull() | (F.col("line_id") != F.col("header_id")))
        .select(
            _digits(cell("census_block")).alias("census_block"),
            *(cell(c).alias(c) for c in TEXT_COLUMNS),
            *(parse_number(cell(c), allow_nan=False).alias(c) for c in NUMBER_COLUMNS),
            "file_name",
            "delivered_at",
            "line_id",
            "line",
            F.col("fields").isNull().alias("odd_quotes"),
        )
    )
    reason = (
        F.when(F.col("odd_quotes"), F.lit("odd_quotes"))
        .when(F.col("census_block").isNull(), F.lit("bad_census_block"))
        .when(F.col("building_type").isNull(), F.lit("missing_building_type"))
    )
    return rows.withColumn("reason", reason).drop("odd_quotes")
