"""Columns computed from Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Rows computed and returned at a time, so that long texts are not held in many copies.
ROWS_AT_A_TIME = 1_000

Compute = Callable[[pa.RecordBatch], list[pa.Array]]


def add_columns(df: DataFrame, fields: StructType, start: Callable[[], Compute]) -> DataFrame:
    """Append computed columns to every row, without a shuffle.

    ``start`` runs once per task and returns the function that turns a batch into
    one array per field, so models and caches are built once per task. A column of
    the input that has the name of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    schema = StructType([*(StructField(f.name, f.dataType) for f in df.schema if f.name in kept), *fields])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(low, ROWS_AT_A_TIME)
                arrays = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*arrays, *compute(part)], names)
        # Python workers outlive their tasks; what this one no longer needs goes back.
        del compute
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
