"""Quality rules as a short-circuit cascade of column expressions.

Each rule is an expression that is true for texts to reject. On a sample of the
documents every rule is timed and its rejections are counted; the cascade then tries
the rules with the most rejections per second first, and a text rejected by one rule
is never shown to the next. The order changes the work, not the verdict.

Everything is built-in SQL functions. Null texts are empty; an empty text has no
words, lines or symbols, and no character rule rejects it.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2_000
WINDOW = 8
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"


# Characters, and the share of a text beyond which it is rejected; ordinary prose
# stays far below.
CHARACTER_SHARES = {
    "symbols": (SYMBOLS, 0.05),
    "capitals": ("[A-Z]", 0.5),
    "digits": ("[0-9]", 0.4),
    "exclamations": ("!", 0.05),
}


def character_rules(text: str = "text") -> dict[str, Column]:
    """A rule for each entry of ``CHARACTER_SHARES``."""
    size = F.greatest(F.length(text), F.lit(1))
    return {
        name: F.regexp_count(F.col(text), F.lit(pattern)) > most * size
        for name, (pattern, most) in CHARACTER_SHARES.items()
    }


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words and their characters, symbols, repeated lines and words in
    repeated windows of ``WINDOW`` words; all over the whole text, within its row."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(c) for c in docs.columns if c.lower() not in names]
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(whole, WHITE_SPACE[1:], " " * 5), " "), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(*kept, whole.alias("__text"), words.alias("__words"), lines.alias("__lines"))

    # One hash for each window of words, then the windows of a text that occur again.
    starts = F.when(F.size("__words") >= WINDOW, F.sequence(F.lit(1), F.size("__words") - WINDOW + 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))
    hashed = parts.select(
        *kept,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("__windows"),
    )
    known = [*kept, *names[:4]]
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    in_order = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.select(*known, F.when(repeats, in_order).alias("__ordered"))
    same = lambda x, k: x["h"].eqNullSafe(F.get("__ordered", k)["h"])
    again = F.filter("__ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    found = ordered.select(*known, F.sort_array(F.transform(again, lambda x: x["i"])).alias("__starts"))
    # Each window adds the words up to the next one, the whole window at most.
    new_words = F.transform(
        "__starts", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("__starts", k + 1) - i, F.lit(WINDOW)))
    )
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(*known, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on a sample, best first."""
    rows = docs.count()
    sample = docs.sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=11).cache()
    sample.count()
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.filter(rule).count()
        gain[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """False at the first rule that rejects; later rules are then not evaluated."""
    return reduce(
        lambda rest, name: F.when(F.coalesce(rules[name], F.lit(False)), F.lit(False)).otherwise(rest),
        reversed(order),
        F.lit(True),
    )
