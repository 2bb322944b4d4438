"""Joins on keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more than one in so many rows are joined without a shuffle.
PARTS = 1_000


def join_counted(rows: DataFrame, values: DataFrame, key: str, count: str, total: int | None = None) -> DataFrame:
    """``rows`` joined with the row of ``values`` that has their ``key``; others are left out.

    ``count`` says how many rows have the key and is dropped. At most ``PARTS`` keys can
    hold more than their share, so their values are broadcast; all other keys are small
    enough to be shuffled. Both tables are read more than once and should be stored ones.
    ``total``, the number of rows, is counted if it is not given.
    """
    if total is None:
        total = values.agg(F.sum(F.col(count).cast("double"))).first()[0] or 0
    often = F.col(count) > total / PARTS
    common, rare = values.filter(often).drop(count), values.filter(~often).drop(count)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(others.join(rare, key))
