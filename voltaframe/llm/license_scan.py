"""Licence phrases and notices in documents, found with a suffix automaton.

The words of all templates form one generalised suffix automaton. Streaming a
document through it gives matching statistics: at each word, the longest run of words
ending there that some template holds. A short phrase is reported at every place
where it stands. For notices, long matches are chained in template order, small gaps
allowed, and a chain that covers ``COVERAGE`` of a template becomes a span.

Most words of a document follow a word that no template has before them; a hash
lookup of word pairs finds the runs worth streaming. The automaton holds the
templates only, so its size does not depend on the corpus.

Null and empty texts have no words and no matches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns
from voltaframe.llm.license_texts import NOTICES, PHRASES
from voltaframe.llm.word_hashes import LETTERS_AND_DIGITS, text_arrays, window_hashes

COVERAGE = 0.8
# Shorter matches do not count towards a notice, unless the notice itself is shorter.
LEAST_MATCH = 3
# Words that may separate two matches of one chain.
GAP = 8

Template = tuple[str, str]
Match = tuple[str, int, int, float]


class SuffixAutomaton:
    """States of all word runs of some word sequences."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # For each state, where its runs end first in each sequence.
        self.places: list[dict[int, int]] = [{}]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state of the runs of q that are no longer than those of p plus the word."""
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if (q := self.next[last].get(word)) is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def add(self, words: Sequence[int]) -> None:
        """Add a sequence."""
        last = 0
        for word in words:
            last = self._extend(last, word)

    def locate(self, sequences: Sequence[Sequence[int]]) -> None:
        """Fill in ``places`` once all sequences are added."""
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self.next[state][word]
                self.places[state].setdefault(number, end)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.places[self.link[state]]
            for number, end in self.places[state].items():
                above[number] = min(end, above.get(number, end))

    def statistics(self, words: Sequence[int]) -> list[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        out = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append((state, length))
        return out


class LicenseScanner:
    """Finds phrases and notices in the UTF-8 bytes of a text."""

    def __init__(self, phrases: Sequence[Template], notices: Sequence[Template]) -> None:
        self.labels = [label for label, _ in [*phrases, *notices]]
        hashes = [LETTERS_AND_DIGITS.words(np.frombuffer(t.encode(), np.uint8)) for _, t in [*phrases, *notices]]
        sequences = [h.tolist() for h in hashes]
        self.sizes, self.n_phrases = [len(s) for s in sequences], len(phrases)
        self.automaton = SuffixAutomaton()
        for words in sequences:
            self.automaton.add(words)
        self.automaton.locate(sequences)
        self.pairs = np.unique(np.concatenate([window_hashes(h, 2) for h in hashes]))
        self.flags = np.zeros(1 << 16, bool)
        self.flags[self.pairs >> np.uint64(48)] = True

    def scan(self, data: np.ndarray) -> tuple[int, list[Match], list[Match]]:
        """Number of words, phrases and notices as (label, first word, end, coverage)."""
        words = LETTERS_AND_DIGITS.words(data)
        pairs = window_hashes(words, 2)
        maybe = np.flatnonzero(self.flags[pairs >> np.uint64(48)])
        known = maybe[np.isin(pairs[maybe], self.pairs)]
        phrases: list[Match] = []
        chains: dict[int, list[list[int]]] = {}
        for run in np.split(known, np.flatnonzero(np.diff(known) > 1) + 1) if len(known) else []:
            first = int(run[0])
            found = self.automaton.statistics(words[first : int(run[-1]) + 2].tolist())
            for i, (state, length) in enumerate(found):
                self._phrases(phrases, first + i + 1, state, length)
                if i + 1 == len(found) or found[i + 1][1] <= length:
                    self._chain(chains, first + i + 1, state, length)
        notices = [
            (self.labels[t], start, end, covered / self.sizes[t])
            for t, parts in chains.items()
            for start, end, _, covered in parts
            if covered >= COVERAGE * self.sizes[t]
        ]
        return len(words), phrases, sorted(notices, key=lambda m: (m[1], m[2], m[0]))

    def _phrases(self, out: list[Match], end: int, state: int, length: int) -> None:
        while state > 0:
            for t, place in self.automaton.places[state].items():
                size = self.sizes[t]
                if t < self.n_phrases and place == size and self.automaton.length[self.automaton.link[state]] < size <= length:
                    out.append((self.labels[t], end - size, end, 1.0))
            state = self.automaton.link[state]
            length = self.automaton.length[state]

    def _chain(self, chains: dict[int, list[list[int]]], end: int, state: int, length: int) -> None:
        for t, place in self.automaton.places[state].items():
            if t < self.n_phrases or length < min(LEAST_MATCH, self.sizes[t]):
                continue
            start, parts = end - length, chains.setdefault(t, [])
            if parts and start - parts[-1][1] <= GAP and place > parts[-1][2]:
                last = parts[-1]
                last[3] += min(end - max(start, last[1]), place - last[2])
                last[1], last[2] = end, place
            else:
                parts.append([start, end, place, length])


MATCH = StructType(
    [
        StructField("label", StringType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("coverage", DoubleType()),
    ]
)


def scan_licenses(
    docs: DataFrame, text: str = "text", phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES
) -> DataFrame:
    """Add ``n_words``, ``phrases`` (every place of a phrase) and ``notices`` (covered spans).

    Positions count words from 0; ends are exclusive.
    """

    def start() -> Compute:
        scanner = LicenseScanner(phrases, notices)
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))
        rows = lambda matches: [dict(zip(MATCH.names, m)) for m in matches]

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            found = [scanner.scan(t) for t in text_arrays(column)]
            return [pa.array([f[0] for f in found], pa.int64()), *(pa.array([rows(f[i]) for f in found], kind) for i in (1, 2))]

        return compute

    fields = [StructField("n_words", LongType()), StructField("phrases", ArrayType(MATCH)), StructField("notices", ArrayType(MATCH))]
    return add_columns(docs, StructType(fields), start)
