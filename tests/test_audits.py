"""Peer limits, yearly totals, run changes and least squares on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaframe.operators.audits import MONTHS, above_peers, total_checks
from voltaframe.operators.regression import least_squares_by
from voltaframe.operators.run_history import run_changes


def test_rows_above_their_peers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    rows = [(i, "a", v) for i, v in enumerate(values)] + [(9, "alone", 1e9)]
    got = above_peers(spark.createDataFrame(rows, "id long, kind string, v double"), "v", ["kind"], "id").collect()
    # Ranks 2 and 4 of five: quartiles 2 and 4, limit 4 + 1.5 * 2.
    assert [(r.id, r.peers, r.upper_limit) for r in got] == [(4, 5, 7.0)]


def test_yearly_totals_against_months(spark):
    months = [f"{p}_{m}" for p in ("kwh", "therm") for m in MONTHS]
    rows = [
        (1, "12", "12.5", *[1.0] * 24),
        (2, " 1.3E1 ", "n/a", *[1.0] * 24),
        (3, "0", None, None, *[1.0] * 23),
        (4, "NaN", "-3", *[1.0] * 12, *[-1.0] * 12),
    ]
    schema = "record_id long, total_kwh string, total_therms string, " + ", ".join(f"{m} double" for m in months)
    got = {(r.record_id, r.measure): (r.outcome, r.difference) for r in total_checks(spark.createDataFrame(rows, schema)).collect()}
    assert got[1, "kwh"] == ("match", 0.0) and got[1, "therms"] == ("match", 0.5)
    assert got[2, "kwh"] == ("mismatch", 1.0) and got[4, "therms"] == ("mismatch", 9.0)
    assert {got[k][0] for k in [(2, "therms"), (3, "kwh"), (3, "therms"), (4, "kwh")]} == {"not_checkable"}


def test_changes_follow_the_time_of_runs(spark):
    def run(run_id, day, *lines):
        return [(run_id, "means.csv", i, line, dt.datetime(2011, 1, day)) for i, line in enumerate(lines, 1)]

    rows = run(7, 1, "COMMUNITY AREA NAME,avg_kwh,avg_therms", "Loop,10,1", "Loop , 20 ,2", "Loop,1")
    rows += run(3, 2, "COMMUNITY AREA NAME,avg_kwh", "Loop,25", "Park,x")
    rows += run(5, 3, "COMMUNITY AREA NAME,avg_kwh,avg_therms", "Loop,5,5", "Park,1,1")
    schema = "run_id long, file_name string, line_no int, line string, written_at timestamp"
    got = {(r.run_id, r.community): tuple(r)[2:] for r in run_changes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (7, "Loop"): (20.0, 2.0, None, None, None),
        (3, "Loop"): (25.0, None, 7, 5.0, None),
        (5, "Loop"): (5.0, 5.0, 3, -20.0, None),
        (3, "Park"): (None, None, None, None, None),
        (5, "Park"): (1.0, 1.0, 3, None, None),
    }


def test_least_squares_matches_a_direct_solution(spark):
    rng = np.random.default_rng(5)
    x = rng.normal([50, 1e6], [10, 3], (40, 2))
    y = 3 + 2 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(0, 1, 40)
    rows = [("noisy", *map(float, (*a, b))) for a, b in zip(x, y)]
    rows += [("dependent", float(i), 2.0 * i + 1, float(i * i)) for i in range(9)]
    rows += [("few", 1.0, 2.0, 3.0), ("few", 2.0, 1.0, 3.0)]
    rows += [("constant", float(i), float(i * i), 4.0) for i in range(5)]
    frame = spark.createDataFrame(rows, "kind string, a double, b double, y double")
    fits = least_squares_by(frame.repartition(4), ["kind"], "y", {"first": "a", "second": "b"})
    got = {(r.kind, r.term): (r.n, r.coefficient, r.r_squared) for r in fits.collect()}
    assert len(got) == 12
    direct = np.linalg.lstsq(np.column_stack([np.ones(40), x - x.mean(0)]), y, rcond=None)[0]
    r_squared = 1 - np.sum((y - direct[0] - (x - x.mean(0)) @ direct[1:]) ** 2) / np.sum((y - y.mean()) ** 2)
    assert got["noisy", "first"] == (40, pytest.approx(direct[1]), pytest.approx(r_squared))
    assert got["noisy", "second"][1] == pytest.approx(direct[2])
    assert got["noisy", "intercept"][1] == pytest.approx(direct[0] - direct[1:] @ x.mean(0))
    for kind, n in (("dependent", 9), ("few", 2)):
        assert {got[kind, t] for t in ("intercept", "first", "second")} == {(n, None, None)}
    assert got["constant", "intercept"] == (5, pytest.approx(4.0), None)


def test_an_empty_table_has_no_fits(spark):
    frame = spark.createDataFrame([], "kind string, a double, y double")
    assert least_squares_by(frame, ["kind"], "y", {"first": "a"}).filter(F.lit(True)).collect() == []
