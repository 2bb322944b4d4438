"""Hostile pages, long texts, and columns named like those of the URL model."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from voltaframe.llm import language_codes, url_filter
from voltaframe.llm.main_text import Page


def test_pages_take_time_in_proportion_to_their_length():
    article = "<article><p>The text of the page.</p></article>"
    for made_up in ("<" + "a" * 160_000, "<div>" * 40_000 + "</b>" * 40_000, "<p>" + "<b>" * 20_000 + "<i></p>" * 20_000):
        start = time.process_time()
        Page(f"<body>{article}{made_up}").main_text()
        assert time.process_time() - start < 3


def test_a_paragraph_ends_before_a_block_however_deep():
    page = Page("<body><article><p>One" + "<b>" * 50 + " two<div>Three</div></article>")
    assert page.main_text() == "One two\n\nThree"
    assert page.parents[page.tags.index("div")] == page.tags.index("article")


def test_long_texts_keep_all_letter_groups(monkeypatch):
    text = np.frombuffer(("Größe über alles, ÉTÉ " * 50).encode(), np.uint8)
    whole = language_codes.gram_counts(text)
    monkeypatch.setattr(language_codes, "BLOCK_BYTES", 7)
    assert (language_codes.gram_counts(text) == whole).all()


def _urls(rng: random.Random, hosts: range) -> list[tuple[str, bool]]:
    """Made-up addresses: blocked ones have hosts with many digits and long queries."""
    rows = []
    for h in hosts:
        bad = h % 2 == 0
        host = f"win{rng.randint(10**6, 10**7)}-{h}.example" if bad else f"{rng.choice(['news', 'blog', 'docs'])}{h}.example"
        tail = "?" + "&".join(f"p{i}={rng.randint(0, 10**6)}" for i in range(6)) if bad else "/a/b"
        rows.append((f"http://{host}/{rng.randint(0, 99)}{tail}", bad))
    return rows


def test_trees_judge_unseen_hosts_and_keep_all_columns(spark):
    rng = random.Random(7)
    labelled = spark.createDataFrame(_urls(rng, range(300)), "url string, blocked boolean")
    names = ["depth", "entropy", "features", "prediction", "probability", "rawPrediction", "row", "suffix", "seen", "label", "found", "verdict"]
    unseen = spark.createDataFrame(_urls(rng, range(1000, 1100)), "url string, truth boolean").withColumns({n: F.lit(n) for n in names})
    judged = url_filter.judge_urls(unseen, labelled, [])
    assert judged.columns == [*unseen.columns[:-1], "host", "path", "rule", "verdict"]
    rows = judged.collect()
    assert all(r[n] == n for r in rows for n in names[:-1])
    assert sum((r.verdict == "block") == r.truth for r in rows) >= 95
