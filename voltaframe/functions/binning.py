"""Binning of numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column | str) -> Column:
    """True when the value is a number other than NaN and +/-infinity; false for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def is_number(c: Column | str) -> Column:
    """True when the value is neither null nor NaN; infinite values count as numbers."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def fixed_width_bin(c: Column | str, width: int = 10) -> Column:
    """Lower edge of the half-open bin [edge, edge + width) holding the value, as bigint.

    9.99 -> 0, 10 -> 10, -0.5 -> -10 for width 10. The input is cast to double
    first so that text or integers never take the integer-division path, and values
    beyond the range of bigint give its largest or smallest value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.floor(c.cast("double") / F.lit(float(width))).cast("double") * F.lit(float(width)))
