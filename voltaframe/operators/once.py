"""Evaluate an expensive expression once per row.

Catalyst pushes filters below projections by substituting the projected
expression into the condition, so a regex split referenced six times in a
filter runs six times per row. A one-element ``explode`` makes the value the
output of a generator, which filters cannot be pushed through: the expression
runs exactly once per row and later steps read the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, evaluated once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
