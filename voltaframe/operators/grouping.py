"""Grouped means and totals, one result at a time or all three in one pass.

Every aggregate here is algebraic (count, sum, mean), so Spark combines rows on
the map side before the shuffle: a key holding a third of all rows still sends
one partial row per map task. The three results of a profile come from a
single scan and a single shuffle: each clean row is expanded into its three
(result, key) pairs before the partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.binning import fixed_width_bin, is_finite
from voltaframe.operators.ordering import with_position

RESULT_COMMUNITY = "community"
RESULT_AGE_BIN = "age_bin"
RESULT_BUILDING_TYPE = "building_type"
RESULTS = (RESULT_COMMUNITY, RESULT_AGE_BIN, RESULT_BUILDING_TYPE)
MEAN_RESULTS = (RESULT_COMMUNITY, RESULT_AGE_BIN)


def means_by(df: DataFrame, key: str, kwh: str = "kwh", therms: str = "therms") -> DataFrame:
    """Unweighted means of kWh and therms per key; repeated rows count each time."""
    return df.groupBy(key).agg(F.avg(kwh).alias("avg_kwh"), F.avg(therms).alias("avg_therms"))


def totals_by(
    df: DataFrame, key: str, kwh: str = "kwh", therms: str = "therms", population: str | None = None
) -> DataFrame:
    """Sums of kWh and therms (and population when given) per key."""
    aggs = [F.sum(kwh).alias("total_kwh"), F.sum(therms).alias("total_therms")]
    if population:
        aggs.insert(0, F.sum(population).alias("total_population"))
    return df.groupBy(key).agg(*aggs)


def three_results(
    clean: DataFrame,
    community: str,
    building_type: str,
    age: str,
    population: str | None = None,
) -> DataFrame:
    """All three results of a profile in one aggregation, in long form.

    Columns: result, group_key (text), age_bin (bigint, only for the age result),
    rows, population (sum, when given), kwh and therms (means for community and
    age bin, sums for building type). Rows whose age is not finite only leave
    the age result.
    """
    age_bin = F.when(is_finite(age), fixed_width_bin(age))

    def key(result: str, group_key: Column, bin_: Column) -> Column:
        return F.struct(
            F.lit(result).alias("result"),
            group_key.cast("string").alias("group_key"),
            bin_.cast("bigint").alias("age_bin"),
        )

    no_bin = F.lit(None).cast("bigint")
    keys = F.array(
        key(RESULT_COMMUNITY, F.col(community), no_bin),
        key(RESULT_AGE_BIN, age_bin.cast("string"), age_bin),
        key(RESULT_BUILDING_TYPE, F.col(building_type), no_bin),
    )
    pop = F.col(population) if population else F.lit(None).cast("double")
    expanded = clean.select(
        F.inline(keys), F.col("kwh"), F.col("therms"), pop.alias("population")
    ).filter((F.col("result") != F.lit(RESULT_AGE_BIN)) | F.col("age_bin").isNotNull())
    grouped = expanded.groupBy("result", "group_key", "age_bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("kwh").alias("kwh_sum"),
        F.sum("therms").alias("therms_sum"),
        F.sum("population").alias("population_sum"),
    )
    is_mean = F.col("result").isin(*MEAN_RESULTS)
    if population:
        pop_out = F.when(F.col("result") == F.lit(RESULT_BUILDING_TYPE), F.col("population_sum"))
    else:
        pop_out = F.lit(None)
    return grouped.select(
        "result",
        "group_key",
        "age_bin",
        "rows",
        pop_out.cast("double").alias("population"),
        F.when(is_mean, F.col("kwh_sum") / F.col("rows")).otherwise(F.col("kwh_sum")).alias("kwh"),
        F.when(is_mean, F.col("therms_sum") / F.col("rows")).otherwise(F.col("therms_sum")).alias("therms"),
    )


def result_order(spec: dict[str, Sequence[tuple[str, bool]]]) -> list[Column]:
    """Combine per-result sort orders into one: each result's terms are null elsewhere."""
    order: list[Column] = []
    for result, terms in spec.items():
        for term in terms:
            order.append(_scoped(term, result))
    return order


def _scoped(term: tuple[str | Column, bool], result: str) -> Column:
    """A (column, ascending) term applied only within one result (null elsewhere)."""
    expr, ascending = term
    expr = F.col(expr) if isinstance(expr, str) else expr
    scoped = F.when(F.col("result") == F.lit(result), expr)
    return scoped.asc_nulls_first() if ascending else scoped.desc_nulls_last()


def sort_term(column: str, ascending: bool = True) -> tuple[str, bool]:
    """A sort term by column name, resolved when the order is built."""
    return (column, ascending)


def positioned_results(long: DataFrame, spec: dict[str, Sequence[tuple[str, bool]]]) -> DataFrame:
    """Add each result's 1-based position in its own order."""
    return with_position(long, result_order(spec), within=["result"])
