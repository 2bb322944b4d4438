"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a naive-Bayes classifier over hashed
byte n-grams tells the languages whose bit is one from the others. A text's evidence
for all bits is decoded by loss: the codeword with the smallest sum of logistic
losses wins, so a few wrong bits are outvoted. The winner's share of the belief is
its score; a low one is flagged as ambiguous.

The classifiers need only n-gram counts per language, which are summed over all
training rows in Spark. Letters are lower-cased; digits, symbols and white space
count as one separator. Texts that are null or hold no letter are ``und`` with score
0, and so is everything when no training row has a language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns
from voltaframe.llm.word_hashes import BLOCK_BYTES, text_arrays

GRAM_BITS = 14
GRAM_LENGTHS = (2, 3, 4)
# Up to this many languages every possible split of them is a bit of the code.
EXHAUSTIVE = 7
# Evidence counts per n-gram, up to this factor for long texts, so that a text in two
# languages stays undecided however long it is.
MOST_EVIDENCE = 12.0
# Predictions with a lower score are flagged.
AMBIGUOUS_BELOW = 0.8
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_counts(data: np.ndarray) -> np.ndarray:
    """Counts of the hashed n-grams of a text; runs of separators hold no n-gram."""
    total = np.zeros(1 << GRAM_BITS, np.int64)
    letters = np.pad(_LETTERS[data], 1, constant_values=32)
    # Two-byte Latin capitals (from U+00C0 to U+00DE) become small letters.
    capital = (letters[:-1] == 0xC3) & (letters[1:] < 0x9F) & (letters[1:] >= 0x80)
    letters[1:][capital] += 32
    letters = letters[np.flatnonzero((letters[1:] != 32) | (letters[:-1] != 32))]
    # A block goes on as far as the n-grams that begin in it.
    for low in range(0, len(letters), BLOCK_BYTES):
        codes = part = letters[low : low + BLOCK_BYTES + max(GRAM_LENGTHS) - 1].astype(np.uint32)
        for n in range(2, max(GRAM_LENGTHS) + 1):
            codes = codes[:-1] * np.uint32(257) + part[n - 1 :]
            if n in GRAM_LENGTHS:
                slots = (codes[:BLOCK_BYTES] * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
                total += np.bincount(slots, minlength=len(total))
    return total


def has_letter(data: np.ndarray) -> bool:
    """True when the text holds a letter of any script."""
    small = data | 32
    if ((small >= 97) & (small <= 122)).any():
        return True
    return bool((data >= 128).any()) and any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language; no column is constant."""
    if languages <= EXHAUSTIVE:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        rng, width = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(languages)))
        bits = rng.permuted(np.tile(np.arange(languages)[:, None] % 2, width), axis=0)
    return 2 * bits - 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """The language, its share of the belief, and whether that share is low."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        n = max(counts.sum(), 1)
        evidence = (counts @ self.weights) / n * min(np.sqrt(n), MOST_EVIDENCE)
        losses = np.logaddexp(0, -self.codes * evidence).mean(1)
        belief = np.exp(losses.min() - losses)
        best, score = int(np.argmin(losses)), float(1 / belief.sum())
        return self.languages[best], score, score < AMBIGUOUS_BELOW


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Fit on every row that has a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for data, name in zip(text_arrays(batch.column(0)), batch.column(1).to_pylist()):
                counts = gram_counts(data)
                totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(counts[at])], ["name", "gram", "n"])

    rows = docs.filter(F.col(language).isNotNull()).select(F.col(text), F.col(language).cast("string"))
    sums = rows.mapInArrow(count, "name string, gram long, n long").groupBy("name", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["name"].to_pylist()))
    if not languages:
        return None
    place = {name: i for i, name in enumerate(languages)}
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    counts[[place[n] for n in sums["name"].to_pylist()], sums["gram"].to_numpy()] += sums["n"].to_numpy()
    shares, codes = counts / counts.sum(1, keepdims=True), codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = np.log((shares.T @ ones) / ones.sum(0)) - np.log((shares.T @ zeros) / zeros.sum(0))
    return LanguageModel(languages, codes, weights)


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""

    def start() -> Compute:
        def one(data: np.ndarray) -> tuple[str, float, bool]:
            if model is None or not has_letter(data):
                return UNKNOWN, 0.0, False
            return model.decode(gram_counts(data))

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            found = [one(t) for t in text_arrays(column)]
            return [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

        return compute

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return add_columns(docs, StructType(fields), start)
