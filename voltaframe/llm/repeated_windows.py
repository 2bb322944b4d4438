"""Removal of passages that earlier documents already hold.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash. A word is
removed when one of the windows covering it also occurs in a document with a
smaller id, so the first document keeps the passage and all others lose it;
overlapping windows merge into maximal removal intervals.

The corpus is cut into units of documents by a hash of their id. Each unit sends
one entry per distinct window (its hash and the smallest id that has it) to the
bucket of that hash range; buckets answer with one bit per entry: is there a
smaller id elsewhere? So a passage that a third of all documents share costs one
entry per unit, and nothing but the entries, the bits and the texts once is
shuffled. Units and buckets are sized from the bytes of all texts.

Null and empty texts have no words and stay as they are; texts shorter than a window
lose nothing. Repeated rows of one id never count against each other. Rows without
an id come after all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from voltaframe.llm.word_hashes import (
    SPACE_SEPARATED,
    bucket_slices,
    covered,
    pack,
    text_arrays,
    unpack,
    window_hashes,
    without_words,
)

WINDOW = 13
# Text bytes whose windows one unit or one bucket holds in memory at a time.
UNIT_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max


class _Unit:
    """The distinct windows of a unit, with the smallest document id of each."""

    def __init__(self, docs: pa.Table, id_column: str, text: str, window: int) -> None:
        ids = docs[id_column].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.rows = docs.take(self.order)
        self.ids = ids[self.order]
        hashes = [window_hashes(SPACE_SEPARATED.words(t), window) for t in text_arrays(self.rows[text])]
        self.sizes = [len(h) for h in hashes]
        self.owners = np.repeat(self.ids, self.sizes)
        # Rows are in id order, so the first occurrence has the smallest id.
        self.distinct, first, self.inverse = np.unique(
            np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_index=True, return_inverse=True
        )
        self.smallest = self.owners[first]


def remove_repeated_windows(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """The documents with repeated passages cut from the text, plus ``n_words`` (before)
    and ``n_removed``. Kept words keep their order and separators."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    units, buckets = 1 + total // UNIT_BYTES, 1 + total // BUCKET_BYTES
    added = ("n_words", "n_removed")
    columns = [c for c in docs.columns if c.lower() not in added]
    # Rows without an id are dealt by their text.
    unit = F.pmod(F.xxhash64(id_column, F.when(F.col(id_column).isNull(), F.col(text))), F.lit(units))
    rows = docs.select(*columns, unit.alias("__unit"))

    def entries(docs: pa.Table) -> pa.Table:
        unit, out = _Unit(docs, id_column, text, window), []
        number = docs["__unit"][0].as_py()
        for bucket, x, y in bucket_slices(unit.distinct, buckets):
            steps = np.diff(unit.distinct[x:y], prepend=np.uint64(0))
            out.append((number, bucket, pack(steps), pack(unit.smallest[x:y])))
        names = ["__unit", "bucket", "hashes", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[i] for r in out], kinds[i]) for i in range(4)], names)

    def answers(bucket: pa.Table) -> pa.Table:
        steps = [unpack(x.as_py(), np.uint64) for x in bucket["hashes"]]
        hashes = np.concatenate([np.cumsum(x) for x in steps])
        ids = np.concatenate([unpack(x.as_py(), np.int64) for x in bucket["ids"]])
        order = np.argsort(hashes)
        ordered = hashes[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0)
        least = np.minimum.reduceat(ids[order], starts)
        repeated = np.empty(len(ids), bool)
        repeated[order] = ids[order] > np.repeat(least, np.diff(starts, append=len(ids)))
        ends = np.cumsum([len(x) for x in steps])
        bits = [np.packbits(x).tobytes() for x in np.split(repeated, ends[:-1])]
        return pa.table([bucket["__unit"], bucket["bucket"], pa.array(bits, pa.binary())], ["__unit", "bucket", "bits"])

    schema = StructType(
        [*(StructField(f.name, f.dataType) for f in docs.select(*columns).schema)]
        + [StructField(c, LongType()) for c in added]
    )

    def cut(docs: pa.Table, bits: pa.Table) -> pa.Table:
        unit = _Unit(docs, id_column, text, window)
        marks = dict(zip(bits["bucket"].to_pylist(), bits["bits"].to_pylist()))
        elsewhere = np.zeros(len(unit.distinct), bool)
        for bucket, x, y in bucket_slices(unit.distinct, buckets):
            elsewhere[x:y] = np.unpackbits(np.frombuffer(marks[bucket], np.uint8), count=y - x)
        repeated = elsewhere[unit.inverse] | (unit.owners > unit.smallest[unit.inverse])
        texts, n_words, n_removed, at = [], [], [], 0
        for data, size, known in zip(text_arrays(unit.rows[text]), unit.sizes, unit.rows[text].is_valid().to_pylist()):
            starts, _ = SPACE_SEPARATED.bounds(data)
            removed = covered(repeated[at : at + size], window, len(starts))
            texts.append(without_words(data, starts, removed) if known else None)
            n_words.append(len(starts))
            n_removed.append(int(removed.sum()))
            at += size
        new = {text: pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table([new[c] if c in new else unit.rows[c] for c in schema.names], schema.names)

    marks = (
        rows.groupBy("__unit")
        .applyInArrow(entries, "__unit long, bucket long, hashes binary, ids binary")
        .groupBy("bucket")
        .applyInArrow(answers, "__unit long, bucket long, bits binary")
    )
    return rows.groupBy("__unit").cogroup(marks.groupBy("__unit")).applyInArrow(cut, schema)
