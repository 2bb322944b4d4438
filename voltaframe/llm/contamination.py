"""Benchmark passages in training documents.

Benchmark items are cut into windows of ``WINDOW`` consecutive words (an item with
fewer words is one window) after lower-casing A-Z and dropping everything but
letters, digits and non-ASCII characters. Their sorted hashes are broadcast with the
words themselves; each task rolls over the words of its documents, looks the windows up
and confirms every hit word by word. A document is never shuffled.

A benchmark of up to ``BLOCK_BYTES`` of text takes one pass over the documents. A larger
one is scanned in blocks of items, one after the other. The hits of a block are
checkpointed before the next block is read, so the driver and each task hold one block at
a time whatever the benchmark's size.

Null and empty texts, of documents or items, have no words and no hits. Items that
share an id count once; a hit of an item without an id marks words but names nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns
from voltaframe.llm.word_hashes import LETTERS_AND_DIGITS, text_arrays, window_hashes, without_words

WINDOW = 10
# Some 10 million windows: 300 MB in each Python worker, and 1 GB while the driver sorts them.
BLOCK_BYTES = 64 << 20
# The lookup is preceded by a table of flags indexed by the top bits of a hash; it has at
# least this many bits.
FLAG_BITS = 20

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FIELDS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_spans", ArrayType(SPAN)),
        StructField("hit_items", ArrayType(StringType())),
    ]
)


def _spaced_words(data: np.ndarray) -> np.ndarray:
    """The folded words of a text, each followed by one space, so that windows compare as bytes."""
    inside = LETTERS_AND_DIGITS.member[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    return np.where(inside, LETTERS_AND_DIGITS.fold[data], np.uint8(32))[kept]


class _Windows:
    """Windows of one length by hash: the number of their item, and where they stand in the block's text."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order].astype(np.uint32)
        self.starts, self.ends = starts[order].astype(np.uint32), ends[order].astype(np.uint32)
        self.shift = np.uint64(64 - max(FLAG_BITS, len(hashes).bit_length() + 2))
        self.flags = np.zeros(1 << (64 - int(self.shift)), bool)
        self.flags[hashes >> self.shift] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and where each of them comes first."""
        maybe = np.flatnonzero(self.flags[hashes >> self.shift])
        first = np.searchsorted(self.hashes, hashes[maybe])
        known = self.hashes[np.minimum(first, len(self.hashes) - 1)] == hashes[maybe]
        return maybe[known], first[known]


class BenchmarkWindows:
    """The windows of a block of items, looked up by hash."""

    def __init__(self, ids: list[str | None], texts: Iterable[np.ndarray], window: int) -> None:
        found, parts, at = defaultdict(list), [np.zeros(0, np.uint8)], 0
        for number, text in enumerate(texts):
            data = _spaced_words(text)
            starts, ends = LETTERS_AND_DIGITS.bounds(data)
            length = min(window, len(starts))
            if length:
                hashes = window_hashes(LETTERS_AND_DIGITS.hashes(data, starts, ends), length)
                items = np.full(len(hashes), number)
                found[length].append((hashes, items, at + starts[: len(hashes)], at + ends[length - 1 :]))
                parts.append(data)
                at += len(data)
        self.ids, self.text = ids, np.concatenate(parts)
        self.windows = {length: _Windows(*map(np.concatenate, zip(*rows))) for length, rows in found.items()}
        # Items of the windows met so far, so that one that many items share is confirmed once.
        self.met: dict[bytes, set[str | None]] = {}

    def _items(self, known: _Windows, first: int, words: bytes) -> set[str | None]:
        """Items that hold exactly these words; ``first`` is the first place of their hash."""
        if words not in self.met:
            last = np.searchsorted(known.hashes, known.hashes[first], "right")
            places = zip(*(x[first:last].tolist() for x in (known.items, known.starts, known.ends)))
            self.met[words] = {self.ids[i] for i, a, b in places if self.text[a:b].tobytes() == words}
        return self.met[words]

    def scan(self, text: np.ndarray) -> tuple[int, np.ndarray, set[str | None]]:
        """Number of words of a text, which of them are hit, and the items found."""
        data = _spaced_words(text)
        starts, ends = LETTERS_AND_DIGITS.bounds(data)
        hashes = LETTERS_AND_DIGITS.hashes(data, starts, ends)
        hit, passages = np.zeros(len(starts), bool), {}
        for length, known in self.windows.items():
            for i, first in zip(*(x.tolist() for x in known.places(window_hashes(hashes, length)))):
                words = data[starts[i] : ends[i + length - 1]].tobytes()
                items = self._items(known, first, words)
                if items:
                    hit[i : i + length] = True
                    passages[words] = items
        return len(starts), hit, set().union(*passages.values())


def _blocks(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[tuple[Broadcast, bool]]:
    """The benchmark as broadcast blocks of bounded size, each made when it is asked for, and whether it is the last."""
    spark = benchmark.sparkSession
    count = 1 + (benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64(item, text), F.lit(count))
    for b in range(count):
        rows = benchmark.filter(block == b).select(F.col(item).cast("string"), text).toArrow()
        if b:
            # The caller is done with the block before.
            shared.unpersist()
        shared = spark.sparkContext.broadcast(BenchmarkWindows(rows.column(0).to_pylist(), text_arrays(rows.column(1)), window))
        yield shared, b + 1 == count


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (disjoint word positions, end exclusive) and
    ``hit_items`` (sorted ids of the items found)."""
    for number, (shared, last) in enumerate(_blocks(benchmark, item, "text", window)):

        def start(shared=shared, merge: bool = number > 0) -> Compute:
            windows = shared.value

            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                n_words, spans, items = [], [], []
                column = batch.column(batch.schema.get_field_index(text))
                for row, data in enumerate(text_arrays(column)):
                    count, hit, found = windows.scan(data)
                    if merge:
                        for s in batch.column("hit_spans")[row].as_py():
                            hit[s["start"] : s["end"]] = True
                        found |= set(batch.column("hit_items")[row].as_py())
                    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
                    n_words.append(count)
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    items.append(sorted(found - {None}))
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                return [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]

            return compute

        docs = add_columns(docs, FIELDS, start)
        docs = docs if last else docs.checkpoint()
    return docs


def remove_spans(docs: DataFrame, text: str = "text", spans: str = "hit_spans") -> DataFrame:
    """Cut the words of ``spans`` out of the text; other words keep their separators."""

    def start() -> Compute:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column, out = batch.column(batch.schema.get_field_index(text)), []
            for data, known, cuts in zip(text_arrays(column), column.is_valid(), batch.column(spans)):
                if not len(cuts):
                    out.append(data.tobytes() if known.as_py() else None)
                    continue
                starts, _ = LETTERS_AND_DIGITS.bounds(data)
                removed = np.zeros(len(starts), bool)
                for s in cuts.as_py():
                    removed[s["start"] : s["end"]] = True
                out.append(without_words(data, starts, removed))
            return [pa.array(out, pa.binary()).cast(pa.string())]

        return compute

    return add_columns(docs, StructType([StructField(text, StringType())]), start).select(*docs.columns)
