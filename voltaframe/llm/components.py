"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.llm.counted_join import join_counted

# Links that a task takes at least; each file of a shuffle costs more than a few rows.
LINKS_A_TASK = 20_000


def connected(links: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every end of a link ``a``-``b``; the root is the smallest id.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, the smallest id it knows. Components shrink to
    stars in a number of steps that grows with the logarithm of their size. Each step
    is cut off by a checkpoint, so lost executors cost one step at most. Nodes with very
    many links are few; what they know is broadcast, so their links stay spread. A step
    over few links runs in few tasks, however many partitions a shuffle has; if one task
    is enough, it joins them without a shuffle or a broadcast.
    """
    edges = _directed(links.select("a", "b")).checkpoint()
    before, total = None, edges.count()
    while True:
        tasks = 1 + total // LINKS_A_TASK
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a")).coalesce(tasks)
        n = F.count(F.lit(1)).alias("n")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"), n)
        told = _join(both, least, 2 * total, tasks)
        told = told.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = _directed(told.coalesce(tasks)).coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("root"), n)
        small = _join(large, least, total, tasks).select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = _directed(small.union(least.select("a", "root")).coalesce(tasks)).coalesce(tasks).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, total = state, state[0]
    roots = edges.select("b", "b").distinct().coalesce(tasks)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)


def _join(rows: DataFrame, least: DataFrame, total: int, tasks: int) -> DataFrame:
    if tasks > 1:
        return join_counted(rows, least, "a", "n", total)
    return rows.join(least.drop("n").hint("merge"), "a")


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id, without loops."""
    return links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
