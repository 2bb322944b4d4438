"""The raw extract text as a table of lines, and the positional view of it.

The extract is comma-separated text of 73 columns whose header line may recur
anywhere in a file. The positional profile reads fields by index: it removes
header lines, splits at commas outside double quotes (keeping the quotes), and
requires the fields it uses to exist and be non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.text import HEADER_MARKER, count_char, quoted_field_split
from voltaframe.operators.once import with_computed

# Zero-based field indexes of the extract layout.
COMMUNITY_FIELD = 0
CENSUS_BLOCK_FIELD = 1
BUILDING_TYPE_FIELD = 2
KWH_FIELD = 16
THERMS_FIELD = 31
POPULATION_FIELD = 63
BUILDING_AGE_FIELD = 66

REQUIRED_FIELDS = (
    COMMUNITY_FIELD,
    BUILDING_TYPE_FIELD,
    KWH_FIELD,
    THERMS_FIELD,
    POPULATION_FIELD,
    BUILDING_AGE_FIELD,
)
MEASURE_FIELDS = {
    "kwh": KWH_FIELD,
    "therms": THERMS_FIELD,
    "population": POPULATION_FIELD,
    "building_age": BUILDING_AGE_FIELD,
}
MIN_FIELDS = max(REQUIRED_FIELDS) + 1


def is_header_line(line: str = "line") -> Column:
    """A header line holds the fixed marker anywhere, compared case-sensitively."""
    return F.col(line).contains(HEADER_MARKER)


def header_line_filter(lines: DataFrame) -> DataFrame:
    """Header lines of the extract, wherever they occur, one row per occurrence."""
    return lines.filter(is_header_line()).select("line_id", "source_file", "line_no")


def subtract_header_lines(lines: DataFrame) -> DataFrame:
    """Lines not equal to any header line; repeated data lines all stay.

    A line equals some header line exactly when it holds the marker itself
    (every line holding the marker is a header line), so the set difference is
    a filter: no shuffle of the whole text, and duplicates survive.
    """
    return lines.filter(~is_header_line())


def read_extract_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Extract text files (a file, folder or glob) as a table of lines.

    ``line_id`` is unique but not consecutive and ``line_no`` is null: the
    positional profile needs neither, only the text of every line.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def subtract_lines(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Lines whose text equals no line of ``removed``; duplicates among the rest stay.

    A left anti join on the text, for arbitrary removal sets. For header lines
    :func:`subtract_header_lines` gives the same rows without a shuffle.
    """
    texts = removed.select(F.col("line").alias("__removed")).distinct()
    return lines.join(texts, lines["line"] == texts["__removed"], "left_anti")


def has_balanced_quotes(line: str = "line") -> Column:
    """True when the line holds an even number of double quotes."""
    return count_char(F.col(line), '"') % 2 == 0


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines with balanced quotes, with their fields and field count.

    The split runs once per line even though later filters read many fields.
    """
    balanced = subtract_header_lines(lines).filter(has_balanced_quotes())
    return with_computed(balanced, "fields", quoted_field_split("line")).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def quoted_field_split_table(lines: DataFrame) -> DataFrame:
    """One row per data line with balanced quotes: its fields and their count."""
    return split_fields(lines).select("line_id", "fields", "field_count")


def wide_enough(field_count: str = "field_count") -> Column:
    """True when every used field index exists."""
    return F.col(field_count) >= F.lit(MIN_FIELDS)


def min_width_filter(lines: DataFrame) -> DataFrame:
    """Split lines with at least 67 fields; wider lines pass."""
    return split_fields(lines).filter(wide_enough()).select("line_id", "field_count")


def required_present(fields: str = "fields") -> Column:
    """True when the six used fields are non-empty strings (white space counts)."""
    cond = F.lit(True)
    for i in REQUIRED_FIELDS:
        cond = cond & (F.get(F.col(fields), i) != F.lit(""))
    return cond


def required_fields_filter(lines: DataFrame) -> DataFrame:
    """Wide-enough lines whose six used fields are all non-empty (white space counts)."""
    return split_fields(lines).filter(wide_enough() & required_present()).select("line_id")
