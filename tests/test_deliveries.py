"""Merging delivered files whose columns differ; all lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from voltaframe.operators.history import use_at_month_ends
from voltaframe.plans.deliveries import merge_into_history, merge_new_files, rejected_lines
from voltaframe.sinks.bucket_table import bucket_folders, merges

SCHEMA = "line_id long, file_name string, line_no int, line string, delivered_at timestamp"

FILES = {
    "a.csv": (2, ["CENSUS BLOCK,BUILDING TYPE,BUILDING_SUBTYPE,TOTAL KWH", "1,Home,,10", "2,Home,Small,1e2,extra", "3,,x,1"]),
    "b.csv": (
        3,
        [
            " \r",
            'odd" quote',
            '"Total_kWh ","Building Subtype","building type","census block","Community Area Name"\r',
            '" 20 ","","Home","1","Loop, East"\r',
            '"Total_kWh ","Building Subtype","building type","census block","Community Area Name"\r',
            '"n/a","Small","Home","2"\r',
        ],
    ),
    "c.csv": (1, ["CENSUS BLOCK,BUILDING TYPE,TOTAL KWH", "1,Home,99", "4,Shop,7", "x,Shop,7"]),
    "d.csv": (4, ["BUILDING TYPE,TOTAL KWH", "Home,5"]),
    "e.csv": (3, ["CENSUS BLOCK,BUILDING TYPE", "4,Shop"]),
}


def _lines(spark, names):
    rows, line_id = [], 0
    for name, (day, lines) in FILES.items():
        for n, line in enumerate(lines, 1):
            line_id += 1
            if name in names:
                rows.append((line_id, name, n, line, dt.datetime(2011, 1, day)))
    return spark.createDataFrame(rows, SCHEMA)


def _readings(frame):
    columns = ("census_block", "building_type", "building_subtype", "community_area_name", "total_kwh", "file_name")
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=repr)


EXPECTED = [
    (1, "Home", None, "Loop, East", 20.0, "b.csv"),
    (2, "Home", "Small", None, None, "b.csv"),
    (4, "Shop", None, None, None, "e.csv"),
]


@pytest.mark.parametrize("order", [["abcde"], ["a", "bc", "de"], ["e", "d", "c", "b", "a"]])
def test_merged_readings_do_not_depend_on_the_order_of_files(spark, workdir, order):
    seen = set()
    for names in order:
        seen |= {f"{n}.csv" for n in names}
        merged = merge_new_files(_lines(spark, seen), workdir)
    assert _readings(merged) == EXPECTED
    again = merge_new_files(_lines(spark, seen), workdir)
    assert _readings(again) == EXPECTED
    assert len(merges(spark, workdir)) == len(order)
    reasons = sorted((r.file_name, r.reason) for r in rejected_lines(spark, workdir).collect())
    assert reasons == [
        ("a.csv", "missing_building_type"),
        ("b.csv", "bad_census_block"),
        ("b.csv", "odd_quotes"),
        ("c.csv", "bad_census_block"),
        ("d.csv", "bad_census_block"),
    ]


def test_a_stopped_merge_is_ignored(spark, workdir):
    _lines(spark, {"a.csv"}).select("file_name").write.parquet(f"{workdir}/merge=000000001-stopped/files")
    assert _readings(merge_new_files(_lines(spark, {f"{n}.csv" for n in "abcde"}), workdir)) == EXPECTED


def _all_files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_small_delivery_rewrites_only_its_buckets(spark, workdir):
    many = [(i, "a.csv", i, f"{i},Home" if i else "CENSUS BLOCK,BUILDING TYPE", dt.datetime(2011, 1, 1)) for i in range(200)]
    merge_new_files(spark.createDataFrame(many, SCHEMA), workdir, buckets=8)
    before, files = bucket_folders(spark, workdir), _all_files(workdir)
    one = [(300, "b.csv", 1, "BUILDING TYPE,CENSUS BLOCK,TOTAL KWH", dt.datetime(2011, 1, 2)), (301, "b.csv", 2, "Home,7,70", dt.datetime(2011, 1, 2))]
    table = merge_new_files(spark.createDataFrame(many + one, SCHEMA), workdir)
    after = bucket_folders(spark, workdir)
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert files.items() <= _all_files(workdir).items()
    assert table.count() == 199 and table.filter("total_kwh = 70").count() == 1


def _plain_history(rows):
    """Periods of equal values, from all rows at once: {(block, from): (to, kwh)}."""
    versions = defaultdict(dict)
    for line_id, block, day, kwh in sorted(rows):
        versions[block][day] = kwh
    out = {}
    for block, values in versions.items():
        days = sorted(values)
        starts = [d for i, d in enumerate(days) if not i or values[d] != values[days[i - 1]]]
        for start, end in zip(starts, [*starts[1:], None]):
            out[block, start] = (end, values[start])
    return out


def test_late_files_give_the_same_history(spark, workdir):
    rng = random.Random(6)
    rows, lines = [], defaultdict(list)
    for n in range(12):
        name, day = f"{n}.csv", rng.randint(1, 9)
        lines[name].append((n * 100, name, 1, "CENSUS BLOCK,BUILDING TYPE,TOTAL KWH", dt.datetime(2011, 1, day)))
        for k in range(1, 6):
            block, kwh = rng.randint(1, 4), rng.choice([None, 1.0, 2.0])
            rows.append((n * 100 + k, block, day, kwh))
            lines[name].append((n * 100 + k, name, k + 1, f"{block},Home,{kwh or ''}", dt.datetime(2011, 1, day)))
    names = list(lines)
    rng.shuffle(names)
    for part in (names[:7], names[:8], names):
        table = merge_into_history(spark.createDataFrame([x for n in part for x in lines[n]], SCHEMA), workdir)
    day = lambda t: t and t.day
    got = {(r.census_block, day(r.delivered_at)): (day(r.valid_to), r.total_kwh) for r in table.filter("begins").collect()}
    assert got == _plain_history(rows)


def test_use_at_month_ends(spark):
    day = lambda month, n: dt.datetime(2011, month, n)
    # (community, kWh, from, to): one is replaced within its month, one lasts, one moves, one has no number.
    periods = [("A", 1.0, day(1, 3), day(1, 9)), ("A", 5.0, day(1, 9), None), ("B", 3.0, day(1, 31), day(3, 1)), ("A", 7.0, day(3, 1), None), ("A", float("nan"), day(1, 1), None)]
    rows = [(c, k, 2.0, 10.0, start, end, True) for c, k, start, end in periods]
    schema = "community_area_name string, total_kwh double, total_therms double, average_building_age double, delivered_at timestamp, valid_to timestamp, begins boolean"
    got = use_at_month_ends(spark.createDataFrame(rows, schema)).collect()
    assert {(r.month.month, r.community_area_name, r.readings, r.avg_kwh) for r in got} == {
        (1, "A", 1, 5.0), (2, "A", 1, 5.0), (3, "A", 2, 6.0), (1, "B", 1, 3.0), (2, "B", 1, 3.0)
    }
