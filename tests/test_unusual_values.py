"""Inputs far outside the ordinary: very wide lines, huge numbers, constant columns."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaframe.functions.binning import fixed_width_bin
from voltaframe.functions.text import quoted_field_split, split_every_comma
from voltaframe.operators.versions import latest_versions
from voltaframe.operators import typed as cleaning
from voltaframe.plans import overview, typed
from voltaframe.sources import extract_csv


def _line(block: str, extra: int) -> str:
    fields = [""] * 73
    fields[0], fields[1], fields[2] = '"Loop, East"', block, "Residential"
    fields[16], fields[31], fields[63], fields[66] = "10", "20", "3", "45"
    return ",".join(fields + ["x"] * extra)


def test_very_wide_line_and_long_integer_are_read(spark):
    block = "1234567890123456789"
    rows = [("f", 2, _line(block, 0)), ("f", 3, _line(block, 30_000))]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    plain, wide = extract_csv.extract_csv_scan(lines).orderBy("line_no").collect()
    assert plain[2:] == wide[2:] == ("Loop, East", int(block), "Residential", 10.0, 20.0, 3.0, 45.0)


def test_only_trailing_commas_are_dropped_and_fast(spark):
    rows = spark.createDataFrame([("a,b,,\r",), ("a" + "," * 40_000 + "b",)], "line string")
    began = time.perf_counter()
    first, second = rows.select(quoted_field_split("line").alias("q"), split_every_comma("line").alias("s")).collect()
    assert time.perf_counter() - began < 10
    assert first.q == first.s == ["a", "b", "", "\r"]
    assert len(second.q) == len(second.s) == 40_001


def test_huge_ages_have_a_bin(spark):
    ages = spark.createDataFrame([(9.99,), (10.0,), (-0.5,), (1e20,)], "age double")
    assert [r[0] for r in ages.select(fixed_width_bin("age")).collect()] == [0, 10, -10, 2**63 - 1]


@pytest.fixture()
def records(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/usage_records.parquet")


def test_correlation_is_null_for_a_constant_and_exact_for_a_line(spark, records, workdir):
    rows = records.limit(4).withColumn("n", F.row_number().over(Window.orderBy("record_id")))
    rows = rows.withColumns(
        {
            "community_area_name": F.lit("Loop"),
            "building_type": F.lit("Residential"),
            "average_building_age": F.col("n").cast("double"),
            "total_kwh": (F.col("n") * 2).cast("string"),
            "total_therms": F.lit("7"),
        }
    ).drop("n")
    rows.write.parquet(f"{workdir}/usage_records.parquet")
    got = {r.measure: (r.n, r.pearson_r) for r in typed.age_energy_correlation(spark, workdir).collect()}
    assert got["therms"] == (4, None)
    assert got["kwh"] == (4, pytest.approx(1.0))


def test_group_counts_of_empty_tables_are_zero(spark, small_dir, workdir):
    for name in ("usage_records", "usage_lines"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    rows = overview.group_count(spark, workdir).collect()
    assert len({(r.profile, r.result) for r in rows}) == len(rows) == 6
    assert {r.groups for r in rows} == {0}


def test_latest_version_of_copies_and_corrections(spark):
    day = lambda n: dt.datetime(2011, 1, n)
    rows = [(1, day(3), "old"), (1, day(5), "new"), (1, day(5), "new"), (2, day(4), None), (2, day(4), None)]
    latest = latest_versions(spark.createDataFrame(rows, "record_id long, loaded_at timestamp, total_kwh string"))
    assert sorted(map(tuple, latest.collect())) == [(1, day(5), 2, "new"), (2, day(4), 1, None)]
    assert "collect_set" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_infinite_measures_are_numbers(spark):
    row = lambda i, kwh: (i, dt.datetime(2011, 1, 1), "Loop", "Home", kwh, "1", 1.0, 2.0)
    records = spark.createDataFrame(
        [row(1, "1e400"), row(2, "NaN"), row(3, "5"), row(4, None)],
        "record_id long, loaded_at timestamp, community_area_name string, building_type string, total_kwh string, "
        "total_therms string, total_population double, average_building_age double",
    )
    kept = cleaning.typed_clean_rows(records)
    assert {(r.record_id, r.kwh) for r in kept.collect()} == {(1, float("inf")), (3, 5.0)}
    assert {(r.record_id, r.reason) for r in cleaning.typed_rejected_rows(records).collect()} == {(2, "bad_kwh"), (4, "bad_kwh")}
    assert [r.record_id for r in kept.filter(cleaning.finite_measures()).collect()] == [3]


def test_csv_files_with_very_wide_lines(spark, workdir):
    fields = [""] * 73
    fields[0], fields[1], fields[2], fields[16], fields[31], fields[66] = '"Loop, East"', "12", "Home", "5", " 1e1 ", "3"
    wide = ",".join(fields + ["x"] * 30_000)
    with open(f"{workdir}/wide.csv", "w") as out:
        out.write("\n".join([",".join(f"C{i}" for i in range(73)), wide, "", ",".join(fields[:3])]) + "\n")
    rows = extract_csv.read_extract_csv_files(spark, f"{workdir}/wide.csv").orderBy("total_kwh").collect()
    assert [(r.community_area_name, r.census_block, r.total_kwh, r.total_therms) for r in rows] == [
        ("Loop, East", 12, None, None),
        ("Loop, East", 12, 5.0, 10.0),
    ]
