"""Column expressions: number reading, text splitting, formatting and binning."""

from voltaframe.functions.binning import fixed_width_bin, is_finite
from voltaframe.functions.formatting import format_fixed2, format_magnitude
from voltaframe.functions.numbers import (
    parse_number,
    scrub_digits,
    scrubbed_number,
    trim_whitespace,
)
from voltaframe.functions.text import (
    HEADER_MARKER,
    count_char,
    java_trim,
    quoted_field_split,
    split_every_comma,
)

__all__ = [
    "HEADER_MARKER",
    "count_char",
    "fixed_width_bin",
    "format_fixed2",
    "format_magnitude",
    "is_finite",
    "java_trim",
    "parse_number",
    "quoted_field_split",
    "scrub_digits",
    "scrubbed_number",
    "split_every_comma",
    "trim_whitespace",
]
