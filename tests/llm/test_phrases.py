"""Collocations against a plain count over small texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from voltaframe.llm import phrases

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least: int, top: int) -> set[tuple]:
    """The same report by counting every phrase of every text."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        longer = [q for q in candidates if len(q) == 3]
        scored = []
        for p, a in candidates.items():
            if len(p) == 2 and any(inside(p, q) and 100 * f[q] >= 50 * a for q in longer):
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["the", "The", "of", "é", "ÜB", "a-b", "x1", "(y)", "of the"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 80)))
    odd = [("en", None), (None, "of the of the"), ("en", ""), ("fr", " .,\n"), (None, "of the, of the"), ("und", "of the " * 30)]
    return odd + [(rng.choice(["en", "fr", None]), text()) for _ in range(60)]


@pytest.mark.parametrize("block_bytes, bucket_entries", [(1 << 20, 1 << 20), (300, 50)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, block_bytes, bucket_entries):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "BUCKET_ENTRIES", bucket_entries)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, top in ((3, 1000), (5, 7)):
        found = phrases.mine_phrases(docs, least=least, top=top).collect()
        assert {tuple(r) for r in found} == plain(rows, least, top)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "lang string, text string, phrase string, n long, words int")
    assert phrases.mine_phrases(docs).collect() == []


def test_products_beyond_64_bits_are_exact(spark):
    row = spark.range(1).selectExpr("3000000019L as n", "3000000020L as l", "4000000007L as r")
    score = row.select(phrases._score("n", row["l"], row["r"])).first()[0]
    assert score == 10**6 * 3000000019**2 // (3000000020 * 4000000007)
