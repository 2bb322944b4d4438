"""Positions (1, 2, 3, ...) in a total order, computed without one global task.

A window with no partition clause would move every row into one task. Instead
the rows are range-partitioned and sorted by the order, and the sorted result is
checkpointed to the shared checkpoint folder so its partitions are fixed. Each
row then knows its partition and its index inside it. Counting rows per
(partition, group) block gives a small table (one row per block); a running sum
over it gives each block's offset, and joining it back numbers every row. Only
the block table is ever gathered, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__vf_part"
_ROW = "__vf_row"
_N = "__vf_n"
_OFFSET = "__vf_offset"
_START = "__vf_start"


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    within: Sequence[str] = (),
    kind: str = "int",
) -> DataFrame:
    """Add a 1-based position by ``order``, restarting for each ``within`` group.

    ``kind`` is the position's type; groups of more than 2^31 rows need ``bigint``.

    ``order`` must be a total order (break ties with the key) so that positions
    are deterministic. The sorted rows are materialised once through
    ``checkpoint``; each partition then holds contiguous blocks of rows, one per
    group, and a block's offset is the number of rows of its group in earlier
    partitions.
    """
    within_cols = [F.col(c).asc_nulls_first() for c in within]
    ordered = df.orderBy(*within_cols, *order).checkpoint(eager=True)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _ROW, F.monotonically_increasing_id()
    )
    keys = [_PART, *within]
    blocks = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias(_N), F.min(_ROW).alias(_START))
    if within:
        earlier = Window.partitionBy(*within).orderBy(_PART)
    else:
        # One block per partition: this window sees one row per partition.
        earlier = Window.orderBy(_PART)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    renamed = [f"__vf_within{i}" for i in range(len(within))]
    blocks = blocks.select(
        F.col(_PART).alias("__vf_block_part"),
        *(F.col(c).alias(r) for c, r in zip(within, renamed)),
        _START,
        _OFFSET,
    )
    match = [F.col(_PART) == F.col("__vf_block_part")]
    match += [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(within, renamed)]
    if not within:
        blocks = F.broadcast(blocks)
    numbered = tagged.join(blocks, match)
    pos = F.col(_OFFSET) + (F.col(_ROW) - F.col(_START)) + F.lit(1)
    return numbered.withColumn(name, pos.cast(kind)).drop(
        _PART, _ROW, _OFFSET, _START, "__vf_block_part", *renamed
    )
