"""Totals for the smallest areas that do not expose single customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.numbers import trim_whitespace

# Nested census areas: how many times larger than a block's its number is cut.
LEVELS = {"block": 1, "block group": 1_000, "tract": 10_000, "county": 10_000_000_000}
LEAST_ACCOUNTS = 4


def account_number(text: str) -> Column:
    """The number of accounts; 0 for anything but digits, such as 'Less than 4'."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.rlike(r"^\d+\z"), trimmed.cast("double")).otherwise(0.0)


def publishable_totals(clean: DataFrame, least: int = LEAST_ACCOUNTS) -> tuple[DataFrame, int]:
    """Totals of each published area, and the number of records that stay withheld.

    An area is published if its records that no smaller area published have ``least``
    accounts of both kinds; all others go on to the next larger area. Each step adds up
    the areas left over by the step before, not their records.
    """
    rest = clean.select(
        F.col("census_block").alias("area"),
        F.lit(1).cast("long").alias("records"),
        F.col("kwh").alias("total_kwh"),
        F.col("therms").alias("total_therms"),
        account_number("electricity_accounts").alias("electricity"),
        account_number("gas_accounts").alias("gas"),
    )
    sums, published, before = ("records", "total_kwh", "total_therms", "electricity", "gas"), [], 1
    enough = (F.col("electricity") >= least) & (F.col("gas") >= least)
    for level, size in LEVELS.items():
        step = F.lit(size // before).cast("long")
        area = F.call_function("div", F.col("area") - F.pmod("area", step), step)
        areas = rest.groupBy(area.alias("area")).agg(*(F.sum(c).alias(c) for c in sums)).checkpoint()
        published.append(areas.filter(enough).select(F.lit(level).alias("level"), "area", "records", "total_kwh", "total_therms"))
        rest, before = areas.filter(~enough), size
    withheld = rest.agg(F.sum("records")).first()[0] or 0
    out = published[0]
    for more in published[1:]:
        out = out.union(more)
    return out, withheld
