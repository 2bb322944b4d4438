"""Rendering measures as text the way the result files hold them.

``format_string`` runs Java's formatter on the JVM: '%.2f' rounds half up on
the shortest decimal form of the double (0.125 -> 0.13, 2.675 -> 2.68,
1.005 -> 1.01), always uses a dot, adds no grouping and prints NaN as 'NaN'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed2(c: Column | str) -> Column:
    """A measure with exactly two decimals; null stays null."""
    v = _col(c).cast("double")
    return F.when(v.isNotNull(), F.format_string("%.2f", v))


def format_magnitude(c: Column | str) -> Column:
    """Short label: '%.1fM' from one million, '%.1fK' from one thousand, else '%.0f'.

    There is no billions tier and negative values are never scaled.
    """
    v = _col(c).cast("double")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= F.lit(1_000_000.0), F.format_string("%.1fM", v / F.lit(1_000_000.0)))
        .when(v >= F.lit(1_000.0), F.format_string("%.1fK", v / F.lit(1_000.0)))
        .otherwise(F.format_string("%.0f", v))
    )
