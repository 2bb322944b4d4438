"""The typed reading of the extract text: CSV with a header per file.

Each file's first line (line number 1) is its header. Every other line that is
not blank is parsed with Spark's CSV parser: double quotes enclose a field, are
removed and protect commas; missing trailing fields are null, extra fields are
ignored, empty fields are null. A later line repeating the header is data.
Only the seven used columns are kept; numbers must be decimal or scientific
(the text NaN is not one) and are left null otherwise. No row is dropped here for
bad values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.numbers import parse_number, trim_whitespace
from voltaframe.functions.text import java_trim
from voltaframe.operators.once import with_computed
from voltaframe.sources.extract_lines import (
    BUILDING_AGE_FIELD,
    BUILDING_TYPE_FIELD,
    CENSUS_BLOCK_FIELD,
    COMMUNITY_FIELD,
    KWH_FIELD,
    MIN_FIELDS,
    POPULATION_FIELD,
    THERMS_FIELD,
)

# Fields 0..66 as strings; the parser ignores any further fields.
FIELDS_SCHEMA = ", ".join(f"f{i} string" for i in range(MIN_FIELDS))

# The first fields of a line that is wider: the parser refuses lines of very many fields.
FIRST_FIELDS = r'^(?:(?:"[^"]*+"|[^,"]++)*+,){%d}(?:"[^"]*+"|[^,"]++)*+' % (MIN_FIELDS - 1)

# Characters that no line holds, so that a reader returns lines whole.
NO_SEPARATOR = "\u0001\u0002\u0001"

SCAN_COLUMNS = [
    "source_file",
    "line_no",
    "community_area_name",
    "census_block",
    "building_type",
    "total_kwh",
    "total_therms",
    "total_population",
    "average_building_age",
]


def _f(i: int) -> Column:
    return F.col(f"r.f{i}")


def parse_fields(line: str = "line") -> Column:
    """The used fields of a CSV line as a struct; whatever follows them is not parsed."""
    first = F.nullif(F.regexp_extract(line, FIRST_FIELDS, 0), F.lit(""))
    return F.from_csv(F.coalesce(first, F.col(line)), FIELDS_SCHEMA)


def parse_integer(c: Column) -> Column:
    """An integer read from text: digits with an optional sign, or an integral number."""
    text = trim_whitespace(c)
    number = parse_number(c, allow_nan=False)
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint")).otherwise(
        F.when(number == F.floor(number), number.try_cast("bigint"))
    )


def is_blank(line: str = "line") -> Column:
    """Blank lines (nothing but characters up to U+0020) carry no row."""
    return java_trim(F.col(line)) == F.lit("")


def extract_csv_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of the seven used columns with file and line of origin."""
    return typed_scan(lines.filter((F.col("line_no") > 1) & ~is_blank()))


def typed_scan(body: DataFrame) -> DataFrame:
    """The seven used columns of data lines."""
    parsed = with_computed(body, "r", parse_fields())
    return parsed.select(
        "source_file",
        "line_no",
        _f(COMMUNITY_FIELD).alias("community_area_name"),
        parse_integer(_f(CENSUS_BLOCK_FIELD)).alias("census_block"),
        _f(BUILDING_TYPE_FIELD).alias("building_type"),
        parse_number(_f(KWH_FIELD), allow_nan=False).alias("total_kwh"),
        parse_number(_f(THERMS_FIELD), allow_nan=False).alias("total_therms"),
        parse_number(_f(POPULATION_FIELD), allow_nan=False).alias("total_population"),
        parse_number(_f(BUILDING_AGE_FIELD), allow_nan=False).alias("average_building_age"),
    )


def read_extract_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read extract CSV files (a file, folder or glob) with their headers into the
    seven typed columns, the same reading as :func:`extract_csv_scan`.

    Spark's CSV reader takes each file's first line as its header and returns the others
    whole, so a line of any number of fields is read like those of the line table.
    ``source_file`` is the file's path; ``line_no`` is not known for files split across
    tasks and is null.
    """
    lines = (
        spark.read.schema("line string")
        .options(header=True, sep=NO_SEPARATOR, quote="", maxCharsPerColumn=-1)
        .csv(path)
        .select("line", F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("int").alias("line_no"))
    )
    return typed_scan(lines.filter(~is_blank()))
