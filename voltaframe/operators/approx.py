"""Approximate distinct counts and quantiles over typed clean rows.

Both sketches (HyperLogLog++ and Greenwald-Khanna) merge map-side, so a
community holding a third of the rows costs one small sketch per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_communities(clean: DataFrame) -> DataFrame:
    """Estimated distinct communities per building type, plus all types together
    (building_type null)."""
    return clean.rollup("building_type").agg(
        F.approx_count_distinct("community_area_name", rsd=DISTINCT_RSD).cast("double").alias("estimate")
    )


def approx_median_by(clean: DataFrame, key: str, value: str = "kwh") -> DataFrame:
    """Rows and approximate median of ``value`` per key (rank error at most rows / accuracy)."""
    return clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias(f"median_{value}"),
    )


def approx_quantiles_by(
    clean: DataFrame, key: str, value: str = "kwh", probabilities: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """One row per key and probability with the approximate quantile."""
    probs = [float(p) for p in probabilities]
    grouped = clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("q"),
    )
    pairs = F.arrays_zip(F.array(*(F.lit(p) for p in probs)).alias("p"), F.col("q").alias("v"))
    return grouped.select(key, "rows", F.inline(pairs)).select(
        key, F.col("p"), "rows", F.col("v").alias(value)
    )
