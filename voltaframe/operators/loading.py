"""Stored summaries of loading days that answer questions about any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.dates import utc_date

# Standard error below 1 percent for distinct blocks, and ranks within 0.5 percent.
BLOCKS_PRECISION = 14
RANKS_PRECISION = 1_000


def daily_summaries(clean: DataFrame) -> DataFrame:
    """One row per load day: number of rows and mergeable sketches of blocks and kWh."""
    return clean.groupBy(utc_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("census_block", BLOCKS_PRECISION).alias("blocks"),
        F.kll_sketch_agg_double("kwh", RANKS_PRECISION).alias("kwh"),
    )


def summarise(days: DataFrame, *period: Column) -> DataFrame:
    """Rows, distinct blocks and median kWh of each period, from daily summaries alone.

    A block seen on several days of a period counts once. The median is one of the
    period's values.
    """
    merged = days.groupBy(*period).agg(
        F.sum("rows").alias("rows"),
        F.hll_union_agg("blocks").alias("blocks"),
        F.kll_merge_agg_double("kwh", RANKS_PRECISION).alias("kwh"),
    )
    return merged.select(
        *(c for c in merged.columns if c not in ("rows", "blocks", "kwh")),
        "rows",
        F.hll_sketch_estimate("blocks").cast("double").alias("blocks"),
        F.kll_sketch_get_quantile_double("kwh", F.lit(0.5)).alias("median_kwh"),
    )
