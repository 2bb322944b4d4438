"""Reading numbers out of text columns.

Extracts carry numbers as text, padded, in scientific notation or mixed with junk
such as 'n/a', '--' or thousands separators. Spark's own cast also accepts forms
like '1.5d', '0x1p3' or 'Infinity', so a value is first checked against an
explicit grammar and only then cast. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent: '12', '-3.5', '.5', '7.', '1.2E+04'.
DECIMAL_OR_SCIENTIFIC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# What is left after scrubbing to digits and dots must still be one number.
DIGITS_AND_ONE_DOT = r"^(\d+\.?\d*|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped around numbers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_number(c: Column | str, allow_nan: bool = True) -> Column:
    """Read text as a double after trimming white space.

    Decimal or scientific notation with an optional sign gives its value, the
    exact text 'NaN' gives NaN when ``allow_nan``; null, blank and any other
    text give null.
    """
    text = trim_whitespace(c)
    valid = text.rlike(DECIMAL_OR_SCIENTIFIC)
    if allow_nan:
        valid = valid | (text == F.lit("NaN"))
    return F.when(valid, text.try_cast("double"))


def scrub_digits(c: Column | str) -> Column:
    """Keep only the characters 0-9 and '.', in order ('-5' -> '5', '1.5E9' -> '1.59')."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "")


def scrubbed_number(scrubbed: Column | str) -> Column:
    """Read scrubbed text as a number; null when it is empty or not one number."""
    s = _col(scrubbed)
    return F.when(s.rlike(DIGITS_AND_ONE_DOT), s.try_cast("double"))
