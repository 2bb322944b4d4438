"""Words of UTF-8 text and 64-bit polynomial hashes of them, vectorised with NumPy.

Texts are handled as byte arrays straight from Arrow buffers. A word rule says
which bytes belong to words and how bytes are folded; since every byte of a
non-ASCII character is 0x80 or above, rules over ASCII classes hold byte by byte.
Hashes depend on content only, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
# Long texts are hashed in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20


def text_arrays(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each row of a string column; a null is an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        if not len(chunk):
            continue
        plain = chunk.fill_null("").cast(pa.large_binary())
        _, offsets, data = plain.buffers()
        bounds = np.frombuffer(offsets, np.int64)[plain.offset : plain.offset + len(plain) + 1]
        content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield content[start:end]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int) -> None:
        self._base = np.uint64(base)
        self._inverse = np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, step in (("up", self._base), ("down", self._inverse)):
                table = np.full(size, step, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))


class WordRule:
    """Which bytes make up words, and the value each byte has in a hash."""

    def __init__(self, separators: bytes, lower_case: bool) -> None:
        self.member = np.ones(256, bool)
        self.member[list(separators)] = False
        fold = np.arange(256)
        if lower_case:
            fold[65:91] += 32
        self.member = self.member[fold]
        self.fold = fold.astype(np.uint8)
        self._values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[fold]
        self._powers = _Powers(BASE)

    def bounds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each word."""
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.member[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's folded bytes."""
        out, first = np.empty(len(starts), np.uint64), 0
        while first < len(starts):
            low = int(starts[first])
            last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
            high = int(ends[last - 1])
            self._powers.grow(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self._values[data[low:high]] * self._powers.up[: high - low], out=sums[1:])
            begin = starts[first:last] - low
            out[first:last] = (sums[ends[first:last] - low] - sums[begin]) * self._powers.down[begin]
            first = last
        return mix(out)

    def words(self, data: np.ndarray) -> np.ndarray:
        """Hashes of the words of a text, in order."""
        return self.hashes(data, *self.bounds(data))


# Runs of characters other than white space, unchanged.
SPACE_SEPARATED = WordRule(b"\x20\x09\x0a\x0b\x0c\x0d", lower_case=False)
# Runs of letters, digits and non-ASCII characters, A-Z lower-cased.
LETTERS_AND_DIGITS = WordRule(
    bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123)), lower_case=True
)

_word_powers = _Powers(WORD_BASE)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of every window of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    _word_powers.grow(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _word_powers.up[: len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _word_powers.down[:n])


def pack(values: np.ndarray) -> bytes:
    """Numbers by byte position, so that the many equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def bucket_slices(hashes: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """(bucket, start, end) of the buckets that hold one of the sorted hashes.

    Buckets are equal ranges of hashes; there are fewer than 2**32.
    """
    number = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(number, prepend=~number[:1]))
    return list(zip(number[starts].tolist(), starts.tolist(), np.append(starts[1:], len(hashes)).tolist()))


def covered(flags: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a flagged window of ``length`` words."""
    steps = np.zeros(total + 1, np.int32)
    at = np.flatnonzero(flags)
    steps[at] += 1
    np.subtract.at(steps, np.minimum(at + length, total), 1)
    return np.cumsum(steps[:-1]) > 0


def without_words(data: np.ndarray, starts: np.ndarray, removed: np.ndarray) -> bytes:
    """The text without the marked words and the separators that follow them."""
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    if not len(edges):
        return data.tobytes()
    at = np.append(starts, len(data))[edges].tolist()
    kept = [data[a:b].tobytes() for a, b in zip([0, *at[1::2]], [*at[::2], len(data)])]
    return b"".join(kept)
