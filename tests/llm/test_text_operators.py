"""Text operators against plain versions of their rules, on small rows built here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltaframe.llm import bpe, contamination, license_scan, main_text, near_duplicates, quality_rules, repeated_windows, url_filter
from voltaframe.llm.queries import URL_RULES, tokenizer_file

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def folded(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of few different words, so that windows repeat; odd ones first."""
    rng = random.Random(4)
    odd = [None, "", " \n\t ", "one", "Ünï x  y", "a b\n\na b\n a b", "word " * 5000, "x" * 100_000]
    return odd + [rng.choice([" ", "\n", ", "]).join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, hit_spans int").repartition(3)


def test_repeated_windows_stay_in_the_first_document(docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_windows, "UNIT_BYTES", 20_000)
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", 30_000)
    seen: dict[tuple, int] = {}
    expected = {}
    for i, text in enumerate(texts):
        words, removed = spaced(text), set()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        for k, window in enumerate(windows):
            if seen.get(window, i) < i:
                removed.update(range(k, k + 13))
        for window in windows:
            seen.setdefault(window, i)
        expected[i] = (len(words), len(removed), [w for k, w in enumerate(words) if k not in removed])
    got = repeated_windows.remove_repeated_windows(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, spaced(r.text)) for r in got} == expected


def test_benchmark_windows_are_found_in_any_number_of_blocks(spark, docs, texts, monkeypatch):
    items = [("1", "a b a a b a b b a b a"), ("2", "ONE"), ("2", "ünï x"), (None, "b, b b"), ("4", None), ("5", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for i, text in enumerate(texts):
        words, hit, found = folded(text), set(), set()
        for item, content in items:
            wanted = folded(content)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {item} - {None}
        expected[i] = (len(words), sorted(hit), sorted(found))
    for block_bytes in (1 << 20, 20):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        found = contamination.find_contamination(docs, benchmark)
        got = {r.doc_id: (r.n_words, [k for s in r.hit_spans for k in range(s.start, s.end)], r.hit_items) for r in found.collect()}
        assert got == expected
    assert not [r for r in contamination.find_contamination(contamination.remove_spans(found), benchmark.filter("item_id = '2'")).collect() if r.hit_items]


def test_a_task_holds_one_block_of_the_benchmark(spark, docs, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 20)
    benchmark = spark.createDataFrame([(str(i), f"item {i} of many") for i in range(6)], "item_id string, text string")
    found = contamination.find_contamination(docs, benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_licence_phrases_are_found_at_every_place():
    words = "mit license apache general public gnu lesser the under licensed version 2 0".split()
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.NOTICES)
    rng = random.Random(3)
    for _ in range(2000):
        text = rng.choices(words, k=rng.randint(0, 25))
        expected = sorted(
            (label, k) for label, phrase in license_scan.PHRASES for k in range(len(text)) if text[k : k + len(folded(phrase))] == folded(phrase)
        )
        n, phrases, _ = scanner.scan(np.frombuffer(" ".join(text).encode(), np.uint8))
        assert (n, sorted(p[:2] for p in phrases)) == (len(text), expected)


def test_tokens_equal_those_of_the_tokenizer_library(docs, texts):
    extra = ["a<|endoftext|>b", "don't  I'll\u0085 \x1c y\r\n\r\n 12½", "ab" * 3000]
    encoder = bpe.Encoder(bpe.Vocabulary(open(tokenizer_file(), encoding="utf-8").read()))
    library = Tokenizer.from_file(tokenizer_file())
    for text in [*filter(None, texts), *extra]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert encoder.vocabulary.decode(encoder.encode(text)) == text
    decoded = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file()).collect()
    assert all(r.decoded == (r.text or "") for r in decoded)


def test_text_measures(docs, texts):
    for row in quality_rules.text_measures(docs).collect():
        words, text = spaced(row.text), row.text or ""
        places: dict[tuple, list[int]] = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {k + d for at in places.values() if len(at) > 1 for k in at for d in range(8)}
        lines = [line for line in text.split("\n") if spaced(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )


def test_near_copies_share_a_class(spark):
    rng = random.Random(9)
    base = [rng.choice("abcdefgh") + str(rng.randint(0, 999)) for _ in range(400)]
    near = base[:200] + ["changed"] + base[201:]
    far = base[:200] + [str(k) for k in range(200)]
    rows = [(5, base), (3, near), (9, base), (4, far), (7, ["short"]), (8, ["short"])]
    data = [(i, " ".join(w)) for i, w in rows] + [(10, None), (11, ""), (None, "short"), (9, " ".join(base))]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.class_id) for r in near_duplicates.near_duplicate_classes(docs).collect())
    assert got[1:] == [(3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (9, 3), (9, 3), (10, 10), (11, 11)]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).collect() == []


def test_near_copies_are_found_in_groups_of_any_size(spark, monkeypatch):
    """Made-up texts: each differs from the others in places of its own, just above the threshold."""
    monkeypatch.setattr(near_duplicates, "LARGEST", 40)
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    rows = []
    for i in range(300):
        words = base[:]
        for k in rng.sample(range(0, 600, 5), 5):
            words[k] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"y{rng.randrange(10**6)}" for _ in range(50))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: 0 if i < 1000 else i for i, _ in rows}


@pytest.mark.parametrize("size", [1, 5])
def test_texts_with_equal_samples_are_compared_in_bounded_units(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "LARGEST", 100)
    sizes = []

    def compare(units):
        sizes.append(units.groupBy("unit").count().agg({"count": "max"}).first()[0])
        return units.groupBy("unit").applyInArrow(near_duplicates._alike, "a long, b long")

    rows = spark.range(2000).selectExpr("1L as unit", "id", f"{size}L as size", f"cast(repeat('x', {near_duplicates.SAMPLES}) as binary) as marks")
    groups = near_duplicates._connected_units(rows, compare).collect()
    assert sorted(tuple(r) for r in groups) == [(i, 0) for i in range(2000)]
    assert size * max(sizes) <= 100


def test_url_rules_and_parts(spark):
    urls = [None, "no scheme", "HTTP://A.Net/x?y", "https://b.example.net/en/1", "http://example.com/de/?q", "http://x.org/fr/", "http://notnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = pages.limit(0).selectExpr("url", "true as blocked")
    got = [tuple(r)[2:] for r in url_filter.judge_urls(pages, labelled, URL_RULES).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.net", "/x", "net/", "block"),
        ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/", "example.com/de/", "block"),
        ("x.org", "/fr/", "org/fr/", "allow"),
        ("notnet", "/", None, "allow"),
    ]


def test_main_text_leaves_out_what_surrounds_the_article():
    prose = "<p>" + "some words of prose &amp; more. " * 12
    page = (
        "<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class='left menu'>menu</div>"
        f"<div class=post><h2>Title</h2><div>{prose}{prose}<div class=ad>buy</div></div></div>"
        f"<section id=comments><p>{'nice ' * 300}</section><footer>foot</footer></body></html>"
    )
    words = " ".join(("some words of prose & more. " * 12).split())
    assert main_text.Page(page).main_text() == f"Title\n\n{words}\n\n{words}"
    assert main_text.Page("").main_text() == ""
    assert main_text.Page("<div>" * 5000 + "deep").main_text() == "deep"


@pytest.mark.parametrize(
    "page",
    [
        "<body><form id=f><nav>menu</nav><div>{0}</div></form><footer>foot</footer>",
        "<body><main class='has-sidebar'>{0}</main><aside>other</aside>",
        "<body><div class='content no-sidebar'>{0}</div>",
        "<body><div class=banner><article>{0}</article></div><section class=comments><article>{0}{0}</article></section>",
        "<body><div><p class='ad'>buy{0}</div>",
        "<body><ul><li class='share'>share</ul><div>{0}</div>",
        "<head><meta charset=utf-8><div><button>more<div>{0}</div>",
    ],
)
def test_main_text_keeps_articles_in_or_after_marked_elements(page):
    prose = "some words of prose and more. " * 12
    got = main_text.Page(page.format(f"<p>{prose}</p><p>{prose}</p>")).main_text()
    assert got.removeprefix("more\n\n") == f"{prose.strip()}\n\n{prose.strip()}"


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file().startswith(os.environ["TOKENIZER_DIR"])
