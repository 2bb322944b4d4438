"""Byte-level BPE encoding and decoding with a public tokenizer file.

A text is cut into pieces (words with their leading space, numbers, punctuation,
white space) and each piece is merged on its own. A short piece keeps two
contiguous arrays: its parts in order and the merge rank at each boundary between
two parts. The smallest rank is found by a scan, its boundary deleted and the two
neighbouring ranks refreshed, until no pair can merge. Pieces beyond
``SHORT_PIECE`` bytes, for which repeated scans would be quadratic, keep the ranks
in a heap instead; both give the same tokens.

Null and empty texts encode to no tokens and decode to an empty text.
"""

from __future__ import annotations

import heapq
import json
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns

# The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_PIECE = 128
# Encoded pieces remembered per task; the memory is emptied when full.
REMEMBERED_PIECES = 200_000
NO_MERGE = 1 << 60
# A pair of token ids is one number: the first id above this many bits of the second.
PAIR_BITS = 24


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a tokenizer file (its JSON text)."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.letters = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks = {ids[a] << PAIR_BITS | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(letters.get(c, 0) for c in token)
        for token, i in self.added.items():
            self.tokens[i] = token.encode()

    def decode(self, packed: bytes | None) -> str:
        """The text that packed ids stand for."""
        numbers = memoryview(packed or b"").cast("I")
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")

    def merge_short(self, piece: bytes) -> list[int]:
        """Merge by repeated scans of the contiguous rank array."""
        parts, rank = [self.letters[b] for b in piece], self.ranks.get
        ranks = [rank(a << PAIR_BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << PAIR_BITS | parts[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << PAIR_BITS | parts[i + 1], NO_MERGE)
        return parts

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges with the ranks in a heap and the parts in a linked list."""
        parts, n = [self.letters[b] for b in piece], len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                a, b = parts[i], parts[after[i]]
                if (r := self.ranks.get(a << PAIR_BITS | b)) is not None:
                    heapq.heappush(heap, (r, i, a, b))

        for i in range(n - 1):
            offer(i)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merged[r], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]


class Encoder(dict):
    """Packed token ids of pieces, computed on first use and remembered."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_PIECES) -> None:
        self.vocabulary, self._limit = vocabulary, remembered
        self._pieces = regex.compile(PIECES)
        added = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        merge = self.vocabulary.merge_short if len(data) <= SHORT_PIECE else self.vocabulary.merge_long
        ids = array("I", merge(data)).tobytes()
        if len(data) <= SHORT_PIECE:
            if len(self) >= self._limit:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._added.split(text) if self._added else [text]
        ids = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(self.vocabulary.added[part].to_bytes(4, "little"))
            else:
                ids.extend(map(self.__getitem__, self._pieces.findall(part)))
        return b"".join(ids)


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find its remembered pieces."""
    return Encoder(Vocabulary(content))


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Add the token ids of each text, packed as little-endian unsigned 32-bit integers,
    and, in a column named ``decoded``, the text that these ids decode to.

    The tokenizer file (about a megabyte, whatever the corpus) is read once here
    and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Compute:
        encoder = _encoder(shared.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            packed = pa.array((encoder.encode(t.as_py() or "") for t in column), pa.binary())
            if decoded is None:
                return [packed]
            return [packed, pa.array((encoder.vocabulary.decode(x.as_py()) for x in packed), pa.string())]

        return compute

    fields = [StructField(ids, BinaryType()), *([StructField(decoded, StringType())] if decoded else [])]
    return add_columns(docs, StructType(fields), start)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; bytes that are no UTF-8 become U+FFFD."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Compute:
        vocabulary = _encoder(shared.value).vocabulary

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(ids))
            return [pa.array((vocabulary.decode(x.as_py()) for x in column), pa.string())]

        return compute

    return add_columns(encoded, StructType([StructField(text, StringType())]), start)
