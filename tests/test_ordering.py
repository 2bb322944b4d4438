"""Positions computed across partitions equal a brute-force ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from voltaframe.operators.ordering import with_position


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep every range partition, so positions must cross partition borders."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def sorted_partitions(spark, df, order):
    return df.orderBy(*order).rdd.getNumPartitions()


def test_positions_match_sorted_order_across_partitions(spark):
    rnd = random.Random(7)
    # A third of the rows share one value, so ties must be broken by the key.
    rows = [(i, 5.0 if i % 3 == 0 else rnd.random() * 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(13)
    assert sorted_partitions(spark, df, [F.col("v").desc()]) > 1
    out = with_position(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(((r["k"], r["v"], r["position"]) for r in out), key=lambda r: r[2])
    assert [r[2] for r in got] == list(range(1, len(rows) + 1))
    assert [(k, v) for k, v, _ in got] == expected


def test_positions_restart_within_groups(spark):
    rows = [("a", 3), ("a", 1), ("b", 2), ("a", 2), ("b", 1), (None, 9)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = with_position(df, [F.col("v").asc()], within=["g"]).collect()
    got = sorted((r["g"] or "", r["v"], r["position"]) for r in out)
    assert got == [("", 9, 1), ("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1), ("b", 2, 2)]


def test_empty_input_has_no_positions(spark):
    df = spark.createDataFrame([], "k long")
    assert with_position(df, [F.col("k").asc()]).count() == 0


def test_positions_within_groups_spanning_partitions(spark):
    rnd = random.Random(5)
    rows = [(("a", "b", "c")[i % 3] if i % 2 else "a", rnd.random(), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v double, k long").repartition(11)
    assert sorted_partitions(spark, df, [F.col("g"), F.col("v")]) > 3
    out = with_position(df, [F.col("v").asc(), F.col("k").asc()], within=["g"]).collect()
    for group in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[2]))
        got = sorted((r for r in out if r["g"] == group), key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, len(mine) + 1))
        assert [r["k"] for r in got] == [r[2] for r in mine]
