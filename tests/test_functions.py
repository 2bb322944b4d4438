"""Column functions on small hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltaframe.functions import (
    fixed_width_bin,
    format_fixed2,
    format_magnitude,
    java_trim,
    parse_number,
    quoted_field_split,
    scrub_digits,
    scrubbed_number,
    split_every_comma,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12.0),
        (" 174999 ", 174999.0),
        ("-3.5", -3.5),
        ("+2", 2.0),
        (".5", 0.5),
        ("7.", 7.0),
        ("1.2E+04", 12000.0),
        ("1e3", 1000.0),
        ("\t42\n", 42.0),
        ("n/a", None),
        ("--", None),
        ("12,345", None),
        ("", None),
        ("   ", None),
        (None, None),
        ("Infinity", None),
        ("1.5d", None),
        ("0x1p3", None),
        ("Less than 4", None),
    ],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number(F.col("v")), text) == expected


def test_parse_number_nan(spark):
    import math

    assert math.isnan(one(spark, parse_number(F.col("v")), "NaN"))
    assert one(spark, parse_number(F.col("v"), allow_nan=False), "NaN") is None


def test_quoted_field_split_keeps_quotes_and_drops_trailing_empties(spark):
    fields = one(spark, quoted_field_split(F.col("v")), '"x, y","",,z,,')
    assert fields == ['"x, y"', '""', "", "z"]


def test_quoted_field_split_blank_and_commas_only(spark):
    assert one(spark, quoted_field_split(F.col("v")), "") == [""]
    assert one(spark, quoted_field_split(F.col("v")), ",,,") == []
    assert one(spark, quoted_field_split(F.col("v")), 'ab"c,d"e,f') == ['ab"c,d"e', "f"]


def test_split_every_comma(spark):
    assert one(spark, split_every_comma(F.col("v")), "B,1,2,,") == ["B", "1", "2"]
    assert one(spark, split_every_comma(F.col("v")), '"E, F",1,2') == ['"E', ' F"', "1", "2"]
    assert one(spark, split_every_comma(F.col("v")), "") == [""]
    assert one(spark, split_every_comma(F.col("v")), ",,") == []
    assert one(spark, split_every_comma(F.col("v")), "a,,b") == ["a", "", "b"]


def test_java_trim(spark):
    assert one(spark, java_trim(F.col("v")), " \tA , 1\x01 ") == "A , 1"


@pytest.mark.parametrize(
    "text, scrubbed, number",
    [("$1,234.50 kWh", "1234.50", 1234.5), ("-5", "5", 5.0), ("1.5E9", "1.59", 1.59), ("1.2.3", "1.2.3", None), ("abc", "", None)],
)
def test_scrub(spark, text, scrubbed, number):
    assert one(spark, scrub_digits(F.col("v")), text) == scrubbed
    assert one(spark, scrubbed_number(scrub_digits(F.col("v"))), text) == number


@pytest.mark.parametrize("value, text", [(0.125, "0.13"), (2.675, "2.68"), (1.005, "1.01"), (-5.0, "-5.00"), (1234567.891, "1234567.89")])
def test_format_fixed2(spark, value, text):
    assert one(spark, format_fixed2(F.col("v")), value, "v double") == text


def test_format_fixed2_nan_and_null(spark):
    assert one(spark, format_fixed2(F.col("v")), float("nan"), "v double") == "NaN"
    assert one(spark, format_fixed2(F.col("v")), None, "v double") is None


@pytest.mark.parametrize(
    "value, label",
    [
        (802601400.0, "802.6M"),
        (6636627260.0, "6636.6M"),
        (272905.0, "272.9K"),
        (1000.0, "1.0K"),
        (1250.0, "1.3K"),
        (999999.0, "1000.0K"),
        (999.5, "1000"),
        (-5000.0, "-5000"),
        (230.0, "230"),
    ],
)
def test_format_magnitude(spark, value, label):
    assert one(spark, format_magnitude(F.col("v")), value, "v double") == label


@pytest.mark.parametrize("age, edge", [(9.99, 0), (10.0, 10), (-0.5, -10), (150.2, 150), (0.0, 0)])
def test_fixed_width_bin(spark, age, edge):
    assert one(spark, fixed_width_bin(F.col("v")), age, "v double") == edge


def test_two_decimals_round_half_up_on_the_shortest_decimal(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(9)
    values = []
    for _ in range(1000):
        # Made-up values: thousandths (many exact ties), eighths and arbitrary doubles.
        values += [rnd.randint(-10**9, 10**9) / 1000.0, rnd.randint(-10**6, 10**6) / 8.0, rnd.uniform(-1e7, 1e7)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["s"] for r in df.select("i", format_fixed2(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), v


def test_magnitude_labels_on_many_values(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    def q(x: float, places: str) -> str:
        return str(Decimal(repr(x)).quantize(Decimal(places), rounding=ROUND_HALF_UP))

    def label(v: float) -> str:
        if v >= 1_000_000:
            return q(v / 1_000_000, "0.1") + "M"
        if v >= 1_000:
            return q(v / 1_000, "0.1") + "K"
        return q(v, "1")

    rnd = random.Random(4)
    values = [rnd.choice([rnd.randint(-5000, 10**10) * 1.0, rnd.randint(0, 20000) / 10.0]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["s"] for r in df.select("i", format_magnitude(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == label(v), v
