"""Near-duplicate documents by improved consistent weighted sampling.

A text is its multiset of ``SHINGLE``-word shingles, weighted by TF-IDF. Two texts are
near copies when their weighted Jaccard similarity is at least ``SIMILARITY``; classes
are the connected groups of near copies, named by their smallest document id.

1. Shingles in a noticeable share of all documents are counted by lossy counting (the
   share is at most ``SHARE_ERROR`` too low); their number is bounded by the length of an
   average document, not by the corpus. The weight of the commonest shingle is
   ``COMMON_WEIGHT`` of a rare one's, so that boilerplate counts less but a very large
   group of near copies is not pulled apart because its own text is common.
2. Each text gets ``SAMPLES`` weighted samples, banded ``BAND`` by ``BAND``. Exact copies
   are set aside first; one of each goes on.
3. Texts that share a band are compared by their samples. What may be similar forms a
   coarse group; only links that join groups leave a task, never all pairs.
4. The texts of each coarse group are compared exactly, all with all, through postings
   of their shingles, and again only links that join groups are kept.

Bands and coarse groups of more than ``LARGEST`` texts are compared in blocks; where
texts are compared exactly, one with more than ``USUAL_WORDS`` words counts as several. First every
text meets those of its own block and a few that all blocks share, which joins nearly all
of a large group; then every text outside the largest group found meets all others, block
by block. So each pair is compared or known to be connected, whatever the size of its
group. Only a large unit of texts that are mostly unlike each other costs the square of
its number of blocks.

Texts without words are copies of nothing; shorter texts than a shingle are one
shingle. Rows without an id get no class. Repeated rows of an id share its class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns
from voltaframe.llm.components import connected
from voltaframe.llm.word_hashes import LETTERS_AND_DIGITS, mix, text_arrays, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
SAMPLES = 64
BAND = 4
LARGEST = 6_000
USUAL_WORDS = 600
COMMON_SHARE = 0.01
SHARE_ERROR = 0.001
COMMON_WEIGHT = 0.8
# Three standard errors below the similarity that the samples have to show.
COARSE = SIMILARITY - 3 * (SIMILARITY * (1 - SIMILARITY) / SAMPLES) ** 0.5
COUNTED_TOGETHER = 5_000


def shingles(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text and how often each occurs."""
    words = LETTERS_AND_DIGITS.words(data)
    return np.unique(window_hashes(words, min(SHINGLE, max(len(words), 1))), return_counts=True)


class Weights:
    """TF-IDF weights; ``common`` holds sorted hashes and the share of documents with each."""

    def __init__(self, common: np.ndarray, shares: np.ndarray) -> None:
        self.common = np.append(common, np.uint64(0xFFFFFFFFFFFFFFFF))
        idf = np.log(1 / np.clip(shares, COMMON_SHARE, 1)) / np.log(1 / COMMON_SHARE)
        self.factors = np.append(COMMON_WEIGHT + (1 - COMMON_WEIGHT) * idf, 1.0)

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.common, hashes)
        return counts * np.where(self.common[at] == hashes, self.factors[at], 1.0)


def common_shingles(docs: DataFrame, text: str) -> Weights:
    """Shingles that at least about ``COMMON_SHARE`` of the documents hold."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def often() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            kept = n > SHARE_ERROR * len(waiting)
            return pa.RecordBatch.from_arrays([pa.array(found[kept].view(np.int64)), pa.array(n[kept])], ["shingle", "n"])

        for batch in batches:
            for data in text_arrays(batch.column(0)):
                waiting.append(shingles(data)[0])
                if len(waiting) == COUNTED_TOGETHER:
                    yield often()
                    waiting.clear()
        if waiting:
            yield often()

    total = max(docs.count(), 1)
    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counts.filter(F.col("n") >= max(2.0, (COMMON_SHARE - SHARE_ERROR) * total)).toArrow()
    hashes = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Weights(hashes[order], common["n"].to_numpy()[order] / total)


class WeightedSampler:
    """Samples that two weighted sets share with probability equal to their similarity."""

    def __init__(self, seed: int = 17) -> None:
        rng = np.random.default_rng(seed)
        self.seeds = rng.integers(1 << 63, size=SAMPLES, dtype=np.uint64)
        # Gamma(2, 1) variables, drawn once and picked by the bits of a hash.
        self.rates = rng.gamma(2, size=1 << 16).astype(np.float32)
        self.logs = np.log(rng.gamma(2, size=1 << 16)).astype(np.float32)

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        best = np.full(SAMPLES, np.inf, np.float32)
        chosen = np.zeros(SAMPLES, np.uint64)
        columns = np.arange(SAMPLES)
        for low in range(0, len(hashes), 2048):
            part = hashes[low : low + 2048]
            bits = (part[:, None] ^ self.seeds) * np.uint64(0xD6E8FEB86659FD93)
            bits ^= bits >> np.uint64(32)
            bits *= np.uint64(0xA0761D6478BD642F)
            rate = self.rates[bits >> np.uint64(48)]
            shift = ((bits >> np.uint64(8)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
            level = np.floor(np.log(weights[low : low + 2048]).astype(np.float32)[:, None] / rate + shift)
            value = self.logs[(bits >> np.uint64(32)) & np.uint64(0xFFFF)] - rate * (level - shift + 1)
            row = np.argmin(value, 0)
            least = value[row, columns]
            better = least < best
            best[better] = least[better]
            picked = part[row] + level[row, columns].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            chosen[better] = picked[better]
        return mix(chosen ^ self.seeds)


def _signatures(docs: DataFrame, text: str, weights: Weights) -> DataFrame:
    """Add a hash of all words, how many texts of usual length it counts as, a byte of each
    sample, and the keys of the bands."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start() -> Compute:
        sampler, weights = WeightedSampler(), shared.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            prints, sizes, marks, bands = [], [], [], []
            for data in text_arrays(batch.column(batch.schema.get_field_index(text))):
                words = LETTERS_AND_DIGITS.words(data)
                sizes.append(1 + len(words) // USUAL_WORDS)
                if not len(words):
                    prints.append(None), marks.append(None), bands.append(None)
                    continue
                found, counts = np.unique(window_hashes(words, min(SHINGLE, len(words))), return_counts=True)
                samples = sampler.samples(found, weights.of(found, counts))
                prints.append(int(window_hashes(words, len(words)).view(np.int64)[0]))
                marks.append((samples & np.uint64(255)).astype(np.uint8).tobytes())
                bands.append(np.array([window_hashes(b, BAND)[0] for b in samples.reshape(-1, BAND)]).view(np.int64))
            return [pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

        return compute

    fields = [StructField("print", LongType()), StructField("size", LongType()), StructField("marks", BinaryType()), StructField("bands", ArrayType(LongType()))]
    return add_columns(docs, StructType(fields), start).drop(text)


def _connected_units(rows: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected groups (``id``, ``root``) of texts that are compared within their ``unit``.

    ``compare`` gets units whose ``size`` adds up to about ``LARGEST`` at most, and returns
    their links.
    """
    block = LARGEST // 2
    # At most one row for every LARGEST rows, so it can be broadcast.
    large = rows.groupBy("unit").agg(F.sum("size").alias("total")).filter(F.col("total") > LARGEST).checkpoint()
    size = F.coalesce("total", F.lit(1))
    blocks = F.ceil(size / block)
    in_all = F.pmod(F.xxhash64("id", F.lit("shared")), size) < LARGEST // 20
    own = F.array(_part("id", blocks))
    parts = F.when(in_all, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own)
    dealt = rows.join(F.broadcast(large), "unit", "left").withColumn("part", F.explode(parts))
    groups = connected(compare(dealt.withColumn("unit", F.xxhash64("unit", "part")).drop("part", "total", "size")))
    if large.isEmpty():
        return groups

    members = rows.join(F.broadcast(large.select("unit")), "unit").join(groups, "id", "left")
    members = members.withColumn("root", F.coalesce("root", "id")).checkpoint()
    sizes = members.groupBy("unit", "root").agg(F.sum("size").alias("n"))
    apart = sizes.groupBy("unit").agg(
        F.max_by("root", "n").alias("main"), F.sum("n").alias("total"), (F.sum("n") - F.max("n")).alias("outside")
    )
    apart = apart.filter("outside > 0").checkpoint()
    if apart.isEmpty():
        return groups
    # A grid of blocks: those outside the main group by row, all texts by column.
    height, width = F.ceil(F.col("outside") / block), F.ceil(F.col("total") / block)
    column = F.transform(F.sequence(F.lit(0).cast("long"), height - 1), lambda y: y * width + _part("id", width))
    row = F.transform(F.sequence(F.lit(0).cast("long"), width - 1), lambda x: _part("id", height) * width + x)
    cells = F.when(F.col("root") == F.col("main"), column).otherwise(F.array_union(column, row))
    grid = members.join(F.broadcast(apart), "unit").withColumn("cell", F.explode(cells))
    grid = grid.withColumn("unit", F.xxhash64("unit", "cell")).drop("cell", "root", "main", "total", "size", "outside")
    return connected(groups.toDF("a", "b").union(compare(grid)))


def _part(column: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(column, F.lit("part")), parts)


def _links(ids: np.ndarray, among: Callable[[np.ndarray], Callable[[int], np.ndarray]]) -> pa.Table:
    """Links that hold the groups of a unit together.

    ``among(rows)(i)`` tells which of ``rows`` are similar to row ``i``. Rows that a link has
    reached are not compared with each other, so a large group of copies costs little more
    than one comparison for each.
    """
    waiting, links = np.ones(len(ids), bool), []
    rows = np.arange(len(ids))
    similar, left = among(rows), len(ids)
    for first in range(len(ids)):
        reached = [first] if waiting[first] else []
        left -= len(reached)
        waiting[reached] = False
        while reached and left:
            i = reached.pop()
            if left <= len(rows) // 2:
                rows = np.flatnonzero(waiting)
                similar = among(rows)
            found = rows[similar(i)]
            found = found[waiting[found]]
            waiting[found] = False
            left -= len(found)
            reached.extend(found.tolist())
            links.append((np.full(len(found), ids[i]), ids[found]))
    ends = [np.concatenate([x[k] for x in links] or [ids[:0]]) for k in (0, 1)]
    return pa.table([pa.array(x, pa.int64()) for x in ends], ["a", "b"])


def _alike(unit: pa.Table) -> pa.Table:
    """Links between texts whose samples look similar."""
    marks = np.frombuffer(b"".join(unit["marks"].to_pylist()), np.uint8).reshape(-1, SAMPLES)

    def among(rows: np.ndarray) -> Callable[[int], np.ndarray]:
        part = marks[rows]
        return lambda i: (part == marks[i]).mean(1) >= COARSE

    return _links(unit["id"].to_numpy(), among)


def _similar(unit: pa.Table, weights: Weights) -> pa.Table:
    """Links between texts whose weighted Jaccard similarity is high enough."""
    sets = [shingles(t) for t in text_arrays(unit["text"])]
    sizes = np.array([len(s) for s, _ in sets])
    weight = np.concatenate([weights.of(*s) for s in sets])
    owner, (_, number) = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True)
    order = np.argsort(number, kind="stable")
    ends, totals = np.cumsum(sizes), np.bincount(owner, weight, len(sets))

    def among(rows: np.ndarray) -> Callable[[int], np.ndarray]:
        place = np.full(len(sets), -1)
        place[rows] = np.arange(len(rows))
        kept = order[place[owner[order]] >= 0]
        posted, posted_weight = place[owner[kept]], weight[kept]
        first = np.searchsorted(number[kept], np.arange(number.max() + 2))
        lengths = np.diff(first)

        def similar(i: int) -> np.ndarray:
            own = slice(ends[i] - sizes[i], ends[i])
            begin, length = first[number[own]], lengths[number[own]]
            at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
            common = np.bincount(posted[at], np.minimum(posted_weight[at], np.repeat(weight[own], length)), len(rows))
            return common >= SIMILARITY * (totals[rows] + totals[i] - common) - 1e-9

        return similar

    return _links(unit["id"].to_numpy(), among)


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``id_column``, ``class_id``) for each document."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    weights = common_shingles(texts, "text")
    signed = _signatures(texts, "text", weights).checkpoint()
    copies = signed.filter("id is not null and print is not null").groupBy("print").agg(F.min("id").alias("first"))
    kept = signed.join(copies, "print").filter("id = first").select("id", "marks", "bands").dropDuplicates(["id"])

    banded = kept.select("id", "marks", F.posexplode("bands").alias("table", "key"))
    banded = banded.select(F.xxhash64("table", "key").alias("unit"), "id", F.lit(1).cast("long").alias("size"), "marks")
    shared = banded.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("unit")
    units = banded.join(shared, "unit").checkpoint()
    coarse = _connected_units(units, lambda u: u.groupBy("unit").applyInArrow(_alike, "a long, b long"))

    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def compare(units: DataFrame) -> DataFrame:
        held = texts.join(units, "id")
        return held.groupBy("unit").applyInArrow(lambda unit: _similar(unit, sent.value), "a long, b long")

    sized = signed.select("id", "size").dropDuplicates(["id"])
    classes = _connected_units(coarse.join(sized, "id").select(F.col("root").alias("unit"), "id", "size").checkpoint(), compare)

    firsts = copies.join(classes, copies["first"] == classes["id"], "left").select("print", F.coalesce("root", "first").alias("class_id"))
    return signed.select("id", "print").join(firsts, "print", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")
    )
