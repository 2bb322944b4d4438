"""The history of readings that are delivered again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions.dates import utc_month
from voltaframe.functions.binning import is_finite, is_number


def with_periods(rows: DataFrame, key: Sequence[str], values: Sequence[str], time: str = "delivered_at", tie: str = "line_id") -> DataFrame:
    """One row per key and time, with ``begins`` and ``valid_to``.

    Rows with ``begins`` start a period in which the values stay the same, up to
    ``valid_to``. The others repeat the values before them; they matter once a late row
    comes in between. Of rows with the same time the one with the greatest ``tie`` counts.
    They are reduced map-side, so a key has at most one row per delivery in its window.
    """
    kept = F.max_by(F.struct(*values, tie), tie).alias("v")
    each = rows.groupBy(*key, time).agg(kept).select(*key, time, "v.*")
    forth = Window.partitionBy(*key).orderBy(time)
    back = Window.partitionBy(*key).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, -1)
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(forth)) & (F.row_number().over(forth) > 1)
    return each.withColumn("begins", ~same).withColumn("valid_to", F.min(F.when(F.col("begins"), F.col(time))).over(back))


def use_at_month_ends(history: DataFrame, time: str = "delivered_at") -> DataFrame:
    """Mean kWh and therms per community over the readings in force at each month's end.

    ``history`` comes from :func:`with_periods`. Periods are added up by community, first
    and last month before they are spread over the months between, so a reading that stays
    in force for years costs one row.
    """
    last = history.agg(utc_month(F.max(time)).alias("newest"))
    ends = F.coalesce(F.add_months(utc_month("valid_to"), -1), F.col("newest"))
    counted = F.col("community_area_name").isNotNull() & is_number("total_kwh") & is_number("total_therms") & is_finite("average_building_age")
    sums = (
        history.filter(F.col("begins") & counted)
        .crossJoin(F.broadcast(last))
        .groupBy("community_area_name", utc_month(time).alias("first"), ends.alias("last"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("total_kwh").alias("kwh"), F.sum("total_therms").alias("therms"))
        .filter("first <= last")
    )
    months = sums.withColumn("month", F.explode(F.expr("sequence(first, last, interval 1 month)")))
    readings = F.sum("readings")
    return months.groupBy("month", "community_area_name").agg(
        readings.alias("readings"), (F.sum("kwh") / readings).alias("avg_kwh"), (F.sum("therms") / readings).alias("avg_therms")
    )
