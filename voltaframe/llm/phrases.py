"""Collocations: phrases whose words stand together more often than apart.

Set-oriented mining over stored relations of occurrences:

1. Texts are cut into pieces at punctuation and line breaks. The relation of word
   occurrences, sorted by piece and position, is stored once, in blocks of ``BLOCK_BYTES``
   of text; a piece never spans two blocks.
2. Occurrences of a length are counted in groups: each block sends one entry per different
   phrase to the bucket of its hash, and buckets keep phrases found ``least`` times or more.
3. Before the next length, occurrences are reduced to those of frequent phrases. The next
   relation joins the reduced one with itself, by piece and adjacent position; both sides are
   in order, so this is a merge within the block. The reduction uses a filter of fixed size,
   which lets a few rare phrases pass; they fall at the next count, which is exact.
4. Of all blocks that hold a frequent phrase, one returns its words.

So a phrase that a third of all texts repeat costs one entry per block, and what is sent to
every task does not grow with the corpus. Groups (languages) are counted apart. Phrases are
told apart by 64-bit hashes of their words and group.

Null texts are empty, a null group is ``UNKNOWN``. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.llm.counted_join import join_counted
from voltaframe.llm.word_hashes import WordRule, bucket_slices, mix, pack, text_arrays, unpack, window_hashes
from voltaframe.storage import new_run_folder

LONGEST = 3
LEAST = 10
# A phrase is part of a longer one that has at least this share of its occurrences.
CONTAINED = 50
TOP = 2_000
UNKNOWN = "und"
BLOCK_BYTES = 2 << 20
BUCKET_ENTRIES = 1 << 20
# The filter is a table of 2**20 words of 64 bits.
FILTER_BITS = 20
RANKED_APART = 256

PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORDS = WordRule(b" \t.,;:!?\n\x0b\x0c\r", lower_case=True)
LINES = WordRule(b"\n", lower_case=False)


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``BLOCK_BYTES`` that end where a piece does."""
    at = 0
    while len(text) - at > BLOCK_BYTES and (end := PIECE_END.search(text, at + BLOCK_BYTES)):
        yield text[at : end.end()]
        at = end.end()
    yield text[at:]


def _occurrences(text: bytes) -> tuple[int, pa.Array, bytes]:
    """Number of words, the different ones, and their places in order with -1 between pieces."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = WORDS.bounds(data)
    _, first, number = np.unique(WORDS.hashes(data, starts, ends), return_index=True, return_inverse=True)
    folded = WORDS.fold[data].tobytes()
    words = [folded[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    piece = np.cumsum(ENDS_PIECE[data])[starts]
    places = np.insert(number, np.flatnonzero(np.diff(piece)) + 1, -1)
    return len(starts), pa.array(words, pa.binary()).cast(pa.string()), pack(places.astype(np.int32))


def store_occurrences(docs: DataFrame, group: str, text: str, folder: str) -> DataFrame:
    """Write the relation of word occurrences; one row per block, with its number of words."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes, count = defaultdict(list), defaultdict(int), 0

        def block(name: str) -> pa.RecordBatch:
            nonlocal count
            n, words, places = _occurrences(b"\n".join(waiting.pop(name)))
            sizes.pop(name)
            count += 1
            words = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
            number = (TaskContext.get().partitionId() << 32) + count
            columns = [pa.array([number]), pa.array([name]), pa.array([n]), words, pa.array([places])]
            return pa.RecordBatch.from_arrays(columns, ["block", "group", "n", "words", "places"])

        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), text_arrays(batch.column(1))):
                for part in _pieces(data.tobytes()):
                    waiting[name].append(part)
                    sizes[name] += len(part) + 1
                    if sizes[name] >= BLOCK_BYTES:
                        yield block(name)
        for name in list(waiting):
            yield block(name)
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("group"), F.col(text).alias("text"))
    rows.mapInArrow(blocks, "block long, group string, n long, words array<string>, places binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class Filter:
    """A set of hashes of fixed size; a few others seem to be in it, too."""

    def __init__(self, hashes: DataFrame, column: str) -> None:
        """At most 2**``FILTER_BITS`` rows reach the driver, whatever the number of hashes."""
        bit = f"shiftleft(1L, cast(shiftrightunsigned({column}, {58 - FILTER_BITS}) & 63 as int))"
        place = F.shiftrightunsigned(column, 64 - FILTER_BITS).alias("place")
        found = hashes.groupBy(place).agg(F.expr(f"bit_or({bit})").alias("bits")).toArrow()
        self.table = np.zeros(1 << FILTER_BITS, np.uint64)
        self.table[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bits = self.table[hashes >> np.uint64(64 - FILTER_BITS)] >> ((hashes >> np.uint64(58 - FILTER_BITS)) & np.uint64(63))
        return (bits & np.uint64(1)).astype(bool)


class _Block:
    """The occurrences of a block, joined to phrases by adjacent position."""

    def __init__(self, number: int, group: str, words: pa.Array, places: bytes, longest: int) -> None:
        self.number, self.group, self.words, self.places = number, group, words, unpack(places, np.int32)
        # Each word has its group in its hash, so phrases of different groups differ.
        own = LINES.words(np.frombuffer("\n".join([self.group + " ", *self.words.to_pylist()]).encode(), np.uint8))
        hashes = np.append(mix(own[1:] ^ own[:1]), np.uint64(0))[self.places]
        self.phrases = {k: window_hashes(hashes, k) for k in range(1, longest + 1)}
        self.inside = {1: self.places >= 0}
        for k in range(2, longest + 1):
            before = self.inside[k - 1]
            self.inside[k] = before[:-1] & before[1:]

    def owned(self, hashes: np.ndarray) -> np.ndarray:
        return _owned(hashes, np.array([self.number], np.uint64))


def _owned(hashes: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Hashes of the pairs of a phrase and a block."""
    return mix(hashes ^ mix(block + np.uint64(1)))


def _blocks(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            number, group, places = (batch.column(c)[i].as_py() for c in ("block", "group", "places"))
            yield _Block(number, group, batch.column("words")[i].values, places, longest)


def count_phrases(occurrences: DataFrame, length: int, shorter: Filter | None, least: int, buckets: int) -> DataFrame:
    """Hash, number of occurrences and owner of each frequent phrase of a length.

    Only phrases whose parts ``shorter`` holds are counted.
    """
    sent = occurrences.sparkSession.sparkContext.broadcast(shorter)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, length):
            inside = block.inside[length]
            if sent.value is not None:
                frequent = sent.value.holds(block.phrases[length - 1])
                inside = inside & frequent[:-1] & frequent[1:]
            found, n = np.unique(block.phrases[length][inside], return_counts=True)
            rows = [(b, pack(np.diff(found[x:y], prepend=np.uint64(0))), pack(n[x:y])) for b, x, y in bucket_slices(found, buckets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([block.number] * len(rows), pa.int64())]
                + [pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2)],
                ["bucket", "block", "hashes", "counts"],
            )
        pa.default_memory_pool().release_unused()

    def totals(bucket: pa.Table) -> pa.Table:
        steps = [unpack(x.as_py(), np.uint64) for x in bucket["hashes"]]
        hashes, owner = np.concatenate([np.cumsum(x) for x in steps]), np.repeat(bucket["block"].to_numpy(), [len(x) for x in steps])
        order = np.argsort(hashes, kind="stable")
        hashes, first = np.unique(hashes[order], return_index=True)
        n = np.add.reduceat(np.concatenate([unpack(x.as_py(), np.int64) for x in bucket["counts"]])[order], first)
        kept = n >= least
        owned = _owned(hashes[kept], owner[order][first][kept].astype(np.uint64))
        return pa.table({"phrase": hashes[kept].view(np.int64), "n": n[kept], "owned": owned.view(np.int64)})

    dealt = occurrences.mapInArrow(entries, "bucket long, block long, hashes binary, counts binary")
    return dealt.groupBy("bucket").applyInArrow(totals, "phrase long, n long, owned long").checkpoint()


def name_phrases(occurrences: DataFrame, frequent: DataFrame, known: dict[int, Filter]) -> DataFrame:
    """Frequent phrases of two words and more, with their words and the hashes of their parts.

    ``known`` holds the frequent phrases by length; ``frequent`` has their owners.

    ``cuts`` holds, for a cut after each word but the last, the part before and the part after.
    """
    longest = max(known)
    sent = occurrences.sparkSession.sparkContext.broadcast((known, Filter(frequent, "owned")))

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, owners = sent.value
        for block in _blocks(batches, longest):
            for k in range(2, longest + 1):
                at = np.flatnonzero(block.inside[k] & known[k].holds(block.phrases[k]))
                at = at[owners.holds(block.owned(block.phrases[k][at]))]
                found, first = np.unique(block.phrases[k][at], return_index=True)
                at = at[first]
                words = [block.words.take(pa.array(block.places[at + i])) for i in range(k)]
                phrase = [" ".join(w) for w in zip(*(w.to_pylist() for w in words))]
                cuts = [part for j in range(1, k) for part in (block.phrases[j][at], block.phrases[k - j][at + j])]
                cuts = np.stack(cuts, 1).view(np.int64).tolist() if len(at) else []
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64())]
                columns = [found.view(np.int64), [block.group] * len(at), phrase, cuts]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["phrase", "group", "words", "cuts"])
        pa.default_memory_pool().release_unused()

    named = occurrences.mapInArrow(names, "phrase long, group string, words string, cuts array<bigint>")
    return named.dropDuplicates(["phrase"]).join(frequent.select("phrase", "n"), "phrase")


def _score(both: str, left: Column, right: Column) -> Column:
    """Millionths of squared occurrences over those of both parts, in whole numbers."""
    wide = lambda c: c.cast("decimal(19,0)")
    above, below = F.lit(1_000_000).cast("decimal(7,0)") * (wide(F.col(both)) * wide(F.col(both))), wide(left) * wide(right)
    return F.call_function("div", above, below).cast("long")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """``phrase``, and the cut with the lowest score: occurrences ``l`` and ``r`` of its parts."""
    sides = phrases.select("phrase", "n", F.posexplode("cuts").alias("side", "part"))
    uses = sides.groupBy("part").agg(F.count(F.lit(1)).alias("uses"))
    parts = counts.select(F.col("phrase").alias("part"), F.col("n").alias("of_part")).join(uses, "part").checkpoint()
    side = lambda i: F.max(F.when(F.col("side") == i, F.col("of_part"))).alias(f"side{i}")
    known = join_counted(sides, parts, "part", "uses").groupBy("phrase", "n").agg(*(side(i) for i in range(2 * longest - 2)))
    cuts = [
        F.when(left.isNotNull(), F.struct(_score("n", left, right).alias("score"), F.lit(j).alias("cut"), left.alias("l"), right.alias("r")))
        for j in range(longest - 1)
        for left, right in [(F.col(f"side{2 * j}"), F.col(f"side{2 * j + 1}"))]
    ]
    return known.select("phrase", F.least(*cuts, F.lit(None)).alias("weakest")).select("phrase", "weakest.*").drop("cut")


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each group; first within parts of a group, so that none is ranked whole."""
    order = [F.desc("score"), F.desc("n"), F.asc("words")]
    part = F.pmod("phrase", F.lit(RANKED_APART))
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))).filter(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).filter(F.col("rank") <= top)


def mine_phrases(
    docs: DataFrame, group: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST, top: int = TOP
) -> DataFrame:
    """The ``top`` collocations of each group, of two to ``longest`` words.

    ``n`` counts a phrase's occurrences, ``l`` and ``r`` those of the parts of its weakest
    cut, ``total`` all words of the group. Phrases that mostly occur within a longer
    frequent one are left out.
    """
    occurrences = store_occurrences(docs, group, text, f"{new_run_folder(docs.sparkSession, 'phrases')}/occurrences")
    totals = occurrences.groupBy("group").agg(F.sum("n").alias("total"))
    buckets = 1 + (occurrences.agg(F.sum("n")).first()[0] or 0) // BUCKET_ENTRIES
    counts = count_phrases(occurrences, 1, None, least, buckets)
    known, named = {1: Filter(counts, "phrase")}, counts.limit(0)
    for length in range(2, longest + 1):
        found = count_phrases(occurrences, length, known[length - 1], least, buckets)
        known[length], named = Filter(found, "phrase"), named.union(found)
    counts = counts.union(named)
    phrases = name_phrases(occurrences, named, known).checkpoint()
    # The first cut's second part and the last cut's first part are one word shorter.
    inner = F.array(F.get("cuts", F.lit(1)), F.get("cuts", F.size("cuts") - 2))
    longer = phrases.filter(F.size("cuts") > 2).select(F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "phrase", "left").filter(F.coalesce(100 * F.col("longer") < CONTAINED * F.col("n"), F.lit(True)))
    scored = kept.join(_weakest_cuts(phrases, counts, longest), "phrase")
    return _first(scored, top).join(totals, "group").select("group", "rank", F.col("words").alias("phrase"), "n", "l", "r", "total", "score")
