"""Checks of usage records against their own months and against similar buildings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.binning import is_finite
from voltaframe.functions.numbers import parse_number
from voltaframe.operators.ordering import with_position

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Measure -> (column of the stated yearly total, prefix of its monthly columns).
YEARLY_TOTALS = {"kwh": ("total_kwh", "kwh"), "therms": ("total_therms", "therm")}

# Totals are whole numbers: a larger difference is more than rounding.
ROUNDING = 0.5


def total_checks(records: DataFrame) -> DataFrame:
    """Stated yearly total beside the sum of the months, per record and measure.

    ``outcome`` is 'not_checkable' when the total or any month is missing or not finite,
    'mismatch' when the two differ by more than rounding explains, else 'match'.
    """
    sides = F.array(
        *(
            F.struct(
                F.lit(measure).alias("measure"),
                parse_number(total).alias("stated_total"),
                sum((F.col(f"{prefix}_{m}") for m in MONTHS[1:]), F.col(f"{prefix}_{MONTHS[0]}")).alias("months_total"),
            )
            for measure, (total, prefix) in YEARLY_TOTALS.items()
        )
    )
    difference = F.col("stated_total") - F.col("months_total")
    checkable = is_finite("stated_total") & is_finite("months_total")
    outcome = (
        F.when(~checkable, F.lit("not_checkable"))
        .when(F.abs(difference) > ROUNDING, F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return records.select("record_id", F.inline(sides)).select(
        "*", difference.alias("difference"), outcome.alias("outcome")
    )


def above_peers(rows: DataFrame, value: str, peers: Sequence[str], key: str) -> DataFrame:
    """Rows whose value exceeds their peers' upper quartile by over 1.5 quartile ranges.

    Peers share the ``peers`` columns, which are never null; quartiles are exact values at
    ranks ceil(n / 4) and ceil(3n / 4). Ranks come from a distributed sort, so a peer group
    of any size is spread over tasks; only its size and limit are joined back. Adds
    ``peers`` (their number) and ``upper_limit``.
    """
    ranked = with_position(rows, [F.col(value), F.col(key)], "__rank", within=peers, kind="bigint")
    sizes = ranked.groupBy(*peers).agg(F.max("__rank").alias("peers"))
    quartile = (F.col("__rank") == F.ceil(F.col("peers") / 4)) | (F.col("__rank") == F.ceil(F.col("peers") * 3 / 4))
    q1, q3 = F.min(value), F.max(value)
    limits = (
        ranked.join(sizes, list(peers)).filter(quartile).groupBy(*peers, "peers").agg((q3 + 1.5 * (q3 - q1)).alias("upper_limit"))
    )
    return ranked.drop("__rank").join(limits, list(peers)).filter(F.col(value) > F.col("upper_limit"))
