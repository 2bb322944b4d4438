"""Line splitting against a plain Python statement of the same rules, on many
random lines built by the test (one Spark job per rule)."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from voltaframe.functions.text import quoted_field_split, split_every_comma

# A comma splits only when an even number of quotes follows it to the line's end.
OUTSIDE_QUOTES = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')


def drop_trailing_empties(fields: list[str], line: str) -> list[str]:
    if line == "":
        return [""]
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def random_lines(seed: int, balanced: bool) -> list[str]:
    rnd = random.Random(seed)
    lines = ["", ",", ",,,", '""', '"",', 'a,"b,c",,']
    for _ in range(600):
        line = "".join(rnd.choice('ab ,,"') for _ in range(rnd.randint(0, 24)))
        if balanced and line.count('"') % 2:
            line += '"'
        lines.append(line)
    return lines


def test_quoted_split_matches_the_rule(spark):
    lines = random_lines(1, balanced=True)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", quoted_field_split("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == drop_trailing_empties(OUTSIDE_QUOTES.split(line), line), line


def test_comma_split_matches_the_rule(spark):
    lines = random_lines(2, balanced=False)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_every_comma("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == drop_trailing_empties(line.split(","), line), line


def test_number_reading_agrees_with_python_floats(spark):
    import math

    from voltaframe.functions.numbers import parse_number

    grammar = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    rnd = random.Random(3)
    texts = ["NaN", " NaN ", "nan", "Infinity", "1_000", "--", "n/a", "", " "]
    for _ in range(800):
        texts.append("".join(rnd.choice("0123456789.+-eE x,") for _ in range(rnd.randint(0, 9))))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_number("t").alias("v")).collect()}
    for i, text in enumerate(texts):
        core = text.strip(" \t\n\r\f\v")
        if core == "NaN":
            assert math.isnan(got[i])
        elif grammar.fullmatch(core):
            assert got[i] == float(core), text
        else:
            assert got[i] is None, text
