"""Rows joined with the last earlier row of another table, without an equal key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def last_before(rows: DataFrame, time: str, marks: DataFrame, mark_time: str) -> DataFrame:
    """``rows`` with the columns of the last of ``marks`` that is earlier than ``time``.

    They are null where none is earlier; a mark at the same time doesn't count. Of marks
    with one time the greatest by their other columns, in order, counts.

    Both tables are sorted together by time and cut into ranges. Each task fills in the
    marks of its own range, and rows before its first mark take the last one of the ranges
    before, of which there is one per task. Many rows with one time are cut apart, too.
    """
    marked = F.struct(mark_time, *(c for c in marks.columns if c != mark_time))
    mark = rows.select(F.col(time).alias("t"), F.struct("*").alias("row")).withColumn("mark", F.lit(None).cast(marks.select(marked).schema[0].dataType))
    both = mark.unionByName(marks.select(F.col(mark_time).alias("t"), marked.alias("mark")), allowMissingColumns=True)
    # Rows come before marks of their time.
    ordered = both.orderBy("t", F.col("mark").isNotNull(), "mark", F.xxhash64("row")).checkpoint()
    ordered = ordered.withColumn("part", F.spark_partition_id())

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.max("mark").alias("last"))
    parts = parts.select("part", F.max("last").over(earlier).alias("before"))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            marks = batch.column("mark")
            known = marks.is_valid().to_numpy(zero_copy_only=False)
            last = pa.nulls(1, marks.type) if last is None else last
            place = np.maximum.accumulate(np.where(known, np.arange(1, len(known) + 1), 0))
            filled = pa.concat_arrays([last, marks]).take(pa.array(place))
            last = filled[-1:] if len(filled) else last
            rows = pa.array(~known)
            yield pa.RecordBatch.from_arrays([c.filter(rows) for c in (batch.column("row"), filled, batch.column("part"))], ["row", "mark", "part"])

    schema = StructType([StructField(f, ordered.schema[f].dataType) for f in ("row", "mark", "part")])
    filled = ordered.mapInArrow(fill, schema).join(F.broadcast(parts), "part")
    return filled.select("row.*", F.coalesce("mark", "before").alias("mark")).select(*rows.columns, "mark.*")
