"""Operators over usage records against plain versions, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from voltaframe.operators import areas, dependencies, loading, months
from voltaframe.operators.as_of import last_before
from voltaframe.operators.dependencies import column_dependencies
from voltaframe.operators.resampling import mean_intervals
from voltaframe.streaming.corrections import corrections, run_corrections


def moment(minutes: int) -> dt.datetime:
    return dt.datetime(2011, 1, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("marks", [0, 1, 25])
def test_last_mark_before_each_row(spark, marks):
    rng = random.Random(marks)
    # A third of all rows share one time.
    rows = [(i, moment(50 if i % 3 == 0 else rng.randint(0, 99))) for i in range(300)]
    runs = [(n, moment(rng.randint(0, 99) if n else 50)) for n in range(marks)]
    expected = {}
    for i, t in rows:
        before = [(at, n) for n, at in runs if at < t]
        expected[i] = max(before)[::-1] if before else (None, None)
    left = spark.createDataFrame(rows, "id long, t timestamp").repartition(5)
    got = last_before(left, "t", spark.createDataFrame(runs, "run long, at timestamp"), "at")
    assert got.columns == ["id", "t", "at", "run"]
    assert {r.id: (r.run, r["at"]) for r in got.collect()} == expected


def test_periods_from_stored_days(spark):
    rng = random.Random(2)
    rows = [(moment(rng.randint(0, 90 * 1440)), rng.randint(1, 3000), float(rng.randint(0, 10**6))) for _ in range(5000)]
    days = loading.daily_summaries(spark.createDataFrame(rows, "loaded_at timestamp, census_block long, kwh double")).checkpoint()
    from pyspark.sql import functions as F

    for r in loading.summarise(days, F.trunc("day", "month").alias("month")).collect():
        own = [x for x in rows if x[0].month == r.month.month]
        assert r.rows == len(own)
        assert r.blocks == pytest.approx(len({b for _, b, _ in own}), rel=0.05)
        values = sorted(k for *_, k in own)
        assert abs(values.index(r.median_kwh) + 1 - len(values) / 2) <= 0.02 * len(values) + 1


def test_intervals_hold_the_mean_as_often_as_stated(spark):
    rng = np.random.default_rng(3)
    # 200 groups with a known mean of 5, from a skewed distribution.
    rows = [(f"g{g}", i, float(v)) for g in range(200) for i, v in enumerate(rng.gamma(2, 2.5, 60))]
    frame = spark.createDataFrame(rows, "name string, id long, kwh double")
    found = mean_intervals(frame, "name", "kwh", "id").collect()
    assert 0.88 <= np.mean([r.low <= 5 <= r.high for r in found]) <= 0.98
    assert sorted(found) == sorted(mean_intervals(frame.repartition(7), "name", "kwh", "id").collect())


def _usage(record, kind, stated, kwh):
    return (record, kind, stated, "12", *kwh, *([1.0] * 12))


def test_missing_months_and_shapes(spark, workdir):
    names = [f"{p}_{m}" for p in ("kwh", "therm") for m in months.MONTHS]
    flat, summer = [1.0] * 12, [1.0] * 6 + [3.0] * 6
    rows = [
        _usage(1, None, "24", summer),
        _usage(2, None, "48", [None, float("nan")] + summer[2:]),
        _usage(3, None, "3", [None] + summer[1:]),
        _usage(4, "Home", "99", [None] + flat[1:]),
        _usage(5, None, "n/a", [None] + flat[1:]),
        _usage(6, None, "30", summer[:11] + [None]),
        _usage(7, None, "0", [0.0] * 12),
        _usage(8, None, "1", [10 * x for x in summer]),
    ]
    frame = spark.createDataFrame(rows, "record_id long, building_type string, total_kwh string, total_therms string, " + ", ".join(f"{n} double" for n in names))
    filled = months.complete_months(frame)
    got = defaultdict(dict)
    for r in filled.filter("measure = 'kwh'").collect():
        got[r.record_id][r.month] = (r.value, r.estimated)
    assert got[1] == {m: (v, False) for m, v in enumerate(summer, 1)}
    assert got[2][1] == got[2][2] == (pytest.approx((48 - 22) / 2), True)
    assert got[3][1] == got[4][1] == got[5][1] == (None, False)
    assert got[6][12] == (pytest.approx(30 - 21), True)
    grouped, summary = months.shape_groups(filled.filter("measure = 'kwh'"))
    group = {r.record_id: r.group_no for r in grouped.collect()}
    assert set(group) == {1, 2, 6, 8} and group[1] == group[8]
    assert sorted(summary["group_no"]) == sorted(set(group.values())) == [1, 2, 3]


def test_planted_shapes_are_found_whatever_their_scale(spark):
    rng = np.random.default_rng(4)
    planted = [np.roll([6, 3, 2] + [1] * 9, shift) for shift in (0, 3, 6, 9)] + [np.ones(12)]
    rows = []
    for i in range(250):
        use = planted[i % 5] * rng.uniform(0.97, 1.03, 12) * 10 ** rng.uniform(0, 6)
        rows += [(i, m, float(v)) for m, v in enumerate(use, 1)]
    grouped, _ = months.shape_groups(spark.createDataFrame(rows, "record_id long, month int, value double"))
    pairs = {(r.record_id % 5, r.group_no) for r in grouped.collect()}
    assert len(pairs) == 5 and len({g for _, g in pairs}) == 5


def test_areas_are_published_once_they_hide_single_customers(spark):
    base = 170_310_101_001_000
    rows = [
        (base + 1, 1.0, "5", " 4 "),
        (base + 2, 2.0, "Less than 4", "9"),
        (base + 3, 4.0, "4", None),
        (base + 20_000, 8.0, "4", "3"),
        (base + 10**11, 16.0, "1", "1"),
    ]
    frame = spark.createDataFrame(rows, "census_block long, kwh double, electricity_accounts string, gas_accounts string").selectExpr("*", "kwh as therms")
    totals, withheld = areas.publishable_totals(frame)
    assert {tuple(r)[:4] for r in totals.collect()} == {("block", base + 1, 1, 1.0), ("block group", base // 1000, 2, 6.0)}
    assert withheld == 2


def test_column_sets_that_determine_others(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        a, b = rng.choice([None, 1.0, float("nan")]), rng.choice([None, "x", "y"])
        rows.append((a, b, f"{a}{b}" if i else "odd", rng.choice([None, 7])))
    names = ["a", "b", "c", "d"]
    key = lambda v: "nan" if v != v else v
    plain, smaller = set(), []
    for size in (1, 2, 3):
        for held in itertools.combinations(range(4), size):
            for d in set(range(4)) - set(held):
                if any(d == x and s <= set(held) for s, x in smaller):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(key(r[i]) for i in held)][key(r[d])] += 1
                wrong = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if 100 * wrong <= len(rows):
                    smaller.append((set(held), d))
                    plain.add((",".join(names[i] for i in held), names[d], wrong, sum(n for g in groups.values() if (n := sum(g.values())) > 1)))
    frame = spark.createDataFrame(rows, "a double, b string, c string, d int")
    assert {tuple(r) for r in column_dependencies(frame, names).collect()} == plain
    assert column_dependencies(frame.limit(0), names).collect() == []


def test_column_sets_that_earlier_counts_decide_are_not_counted(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i // 2, i // 2 % 40, rng.choice([None, 1, 2]), rng.randint(0, 5), 1 if i % 3 else i) for i in range(600)]
    frame, names = spark.createDataFrame(rows, "a int, b int, c int, d int, e int"), list("abcde")
    expected = set(dependencies.column_dependencies(frame, names).collect())
    assert ("a", "b") in {(r.determinant, r.dependent) for r in expected}
    tried, count = [], dependencies._count
    monkeypatch.setattr(dependencies, "_count", lambda coded, rules, *rest: tried.extend(rules) or count(coded, rules, *rest))
    # Some values now fill more than a part, others share one.
    monkeypatch.setattr(dependencies, "ROWS_A_PART", 30)
    assert set(dependencies.column_dependencies(frame, names).collect()) == expected
    assert len(tried) == len(set(tried)) < 40


def test_corrections_take_no_python_call_per_record(spark, capsys):
    rows = [(r, moment(m), str(m), "1", "C") for r in range(50) for m in (3, 1, 1)]
    log = corrections(spark.createDataFrame(rows, "record_id long, loaded_at timestamp, total_kwh string, total_therms string, community_area_name string"))
    log.explain()
    assert "Pandas" not in capsys.readouterr().out
    assert {(r.record_id, r.kwh_change) for r in log.collect()} == {(r, 2.0) for r in range(50)}


def test_corrections_in_any_order_of_arrival(spark, workdir):
    # (record, minute, kWh); the second file brings a version from before and one from between.
    files = [[(1, 5, "10"), (1, 5, "10"), (1, 9, "NaN"), (2, 1, "1")], [(1, 7, "13"), (1, 2, None), (2, 1, "1"), (2, 3, "1e1")]]
    schema = "record_id long, loaded_at timestamp, total_kwh string, total_therms string, community_area_name string"
    for rows in files:
        frame = spark.createDataFrame([(r, moment(m), k, "1", f"C{m}") for r, m, k in rows], schema)
        frame.coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        log = run_corrections(spark, f"{workdir}/in", f"{workdir}/state", f"{workdir}/out")
    minute = lambda t: int((t - moment(0)).total_seconds() // 60)
    got = {(r.record_id, minute(r.loaded_at), minute(r.previous_loaded_at), r.community_area_name, str(r.kwh_change), r.therms_change) for r in log.collect()}
    assert got == {(1, 5, 2, "C5", "None", 0.0), (1, 7, 5, "C7", "3.0", 0.0), (1, 9, 7, "C9", "nan", 0.0), (2, 3, 1, "C3", "9.0", 0.0)}
    assert run_corrections(spark, f"{workdir}/in", f"{workdir}/state", f"{workdir}/out").count() == 4
