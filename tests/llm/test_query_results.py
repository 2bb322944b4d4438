"""Every column of the corpus queries against plain versions of their rules, on tables built here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltaframe.llm import queries
from voltaframe.llm.license_texts import NOTICES
from voltaframe.llm.quality_rules import CHARACTER_SHARES
from tests.llm.test_text_operators import folded, spaced

ITEMS = [("7", "a b a a b a b b a b a"), ("10", "Ünï, X"), ("10", "one two"), (None, "b; b b"), ("8", None), ("9", "?!")]


def digest(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: odd ones, few different words, symbols, and licence phrases."""
    rng = random.Random(12)
    odd = [None, "", " \n\t ", "one two", "Ünï x  y", "a b\n\na b\n a b", "word " * 4000, "x" * 50_000, "#$% " * 40, "THIS IS LOUD " * 20]
    plain = [rng.choice([" ", "\n", ", "]).join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    licences = [" ".join(rng.choices(["MIT", "license", "Apache", "general", "public"], k=30)) for _ in range(20)]
    prose = [" ".join(f"{rng.choice('cdefg')}{rng.randint(0, 999)}" for _ in range(50)) for _ in range(10)]
    return odd + plain + licences + prose


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def results(query, spark, folder: str) -> dict[int, dict]:
    rows = query(spark, folder).collect()
    found = {r.doc_id: {k: v for k, v in r.asDict().items() if k != "doc_id"} for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, folder, texts):
    library = Tokenizer.from_file(queries.tokenizer_file())
    library.no_truncation()
    library.no_padding()
    expected = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[i] = {"n_tokens": len(ids), "ids_sha256": digest(np.array(ids, "<u4").tobytes()), "decoded_sha256": digest(decoded)}
    assert results(queries.token_digests, spark, folder) == expected


def test_benchmark_hits(spark, folder, texts):
    expected = {}
    for i, text in enumerate(texts):
        words, hit, items = folded(text), set(), set()
        for item, content in ITEMS:
            wanted = folded(content)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            places = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit.update(k + d for k in places for d in range(size))
            items |= {item} - {None} if places else set()
        expected[i] = {
            "n_words": len(words),
            "n_hit": len(hit),
            "n_items": len(items),
            "items_sha256": digest(",".join(sorted(items))),
            "contaminated": bool(hit),
        }
    assert results(queries.benchmark_hits, spark, folder) == expected


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = spaced(text)
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        removed = {k + d for k, window in enumerate(windows) if window in seen for d in range(13)}
        seen.update(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in removed)
        expected[i] = {"n_words": len(words), "n_removed": len(removed), "kept_sha256": digest(kept)}
    assert results(queries.repeated_passages, spark, folder) == expected


def test_license_mentions(spark, folder, texts):
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    got = results(queries.license_mentions, spark, folder)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, row = folded(text), got[i]
        places = [
            (k, label) for label, phrase in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((k for k, _ in places), default=None)
        assert row["last_word"] == max((k for k, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_notices_are_named_when_most_of_their_words_stand_in_order(spark, workdir):
    """Made-up documents: whole notices, long ones with a changed word, and halves of long ones."""
    rows, expected = [], []
    for label, notice in NOTICES:
        words = notice.split()
        rows.append(f"Before it. {notice} After it.")
        expected.append((label, True))
        if len(words) > 25:
            rows.append(" ".join([*words[:12], "altered", *words[13:]]))
            rows.append(" ".join(words[: len(words) // 2]))
            expected += [(label, True), (label, False)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    got = results(queries.license_mentions, spark, workdir)
    assert [(label, label in [n.label for n in got[i]["notices"]]) for i, (label, _) in enumerate(expected)] == expected


def test_rule_verdicts(spark, folder, texts):
    expected = {}
    for i, text in enumerate(texts):
        text, words, places = text or "", spaced(text), {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {k + d for at in places.values() if len(at) > 1 for k in at for d in range(8)}
        lines = [line for line in text.split("\n") if spaced(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        rejected = any(len(re.findall(c, text)) > most * max(len(text), 1) for c, most in CHARACTER_SHARES.values())
        expected[i] = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": failed,
            "kept": not failed and not rejected,
        }
    assert results(queries.rule_verdicts, spark, folder) == expected
    assert {row["kept"] for row in expected.values()} == {True, False}
