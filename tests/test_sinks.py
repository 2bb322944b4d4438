"""Result files: order, format, single-file outputs, refusing overwrite, reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.edge_data import edge_lines, lines_frame
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.plans.common import two_decimal_lines
from voltaframe.plans.positional import positional_results, positional_sections
from voltaframe.sinks.files import (
    read_single_csv,
    read_text_lines,
    write_formatted_csv,
    write_report,
    write_single_csv,
    write_text_parts,
)


@pytest.fixture()
def lines(spark):
    results = positional_results(positional_clean_rows(lines_frame(spark, edge_lines())))
    return two_decimal_lines(results, with_population=True)


def test_text_parts_hold_lines_in_order_and_refuse_overwrite(spark, lines, workdir):
    mine = lines.filter(F.col("result") == "building_type")
    write_text_parts(mine, f"{workdir}/parts")
    back = [r["line"] for r in read_text_lines(spark, f"{workdir}/parts").orderBy("line_no").collect()]
    assert back == ["Commercial,20.00,4000.00,400.00", "Industrial,0.00,500.00,10.00", "Residential,110.00,1900.00,230.00"]
    with pytest.raises(Exception):
        write_text_parts(mine, f"{workdir}/parts")


def test_formatted_csv_has_header_then_lines(spark, lines, workdir):
    mine = lines.filter(F.col("result") == "age_bin")
    write_formatted_csv(mine, f"{workdir}/age.csv", ["age_bin", "avg_kwh", "avg_therms"])
    back = [r["line"] for r in read_text_lines(spark, f"{workdir}/age.csv").orderBy("line_no").collect()]
    assert back == ["age_bin,avg_kwh,avg_therms", "-10,-100.00,30.00", "0,2250.00,205.00", "40,1000.00,100.00"]


def test_single_csv_round_trips_doubles_and_quotes(spark, workdir):
    rows = [('He said "hi", twice', 0.1 + 0.2, 6636967741.0, 1), (" Padded ", 1e-7, 2.5, 2)]
    df = spark.createDataFrame(rows, "k string, a double, b double, position int")
    header = ["COMMUNITY AREA NAME", "avg_kwh", "avg_therms"]
    write_single_csv(df, f"{workdir}/one", header, ["k", "a", "b"])
    write_single_csv(df, f"{workdir}/one", header, ["k", "a", "b"])
    import os

    parts = [p for p in os.listdir(f"{workdir}/one") if p.startswith("part-")]
    assert len(parts) == 1
    back = read_single_csv(spark, f"{workdir}/one", header).orderBy("row_no").collect()
    assert [(r["row_no"], r["COMMUNITY AREA NAME"], float(r["avg_kwh"]), float(r["avg_therms"])) for r in back] == [
        (1, 'He said "hi", twice', 0.1 + 0.2, 6636967741.0),
        (2, " Padded ", 1e-7, 2.5),
    ]


def test_report_sections(spark, lines, workdir):
    write_report(spark, positional_sections(lines), f"{workdir}/report.txt")
    text = [r["line"] for r in read_text_lines(spark, f"{workdir}/report.txt").orderBy("line_no").collect()]
    assert text == [
        "Average Energy Usage by Community Area (RDD):",
        "COMMUNITY AREA NAME,avg_kwh,avg_therms",
        "Oakland,200.00,20.00",
        "Alpha,2000.00,200.00",
        "",
        "Energy Usage by Building Age (Binned) (RDD):",
        "age_bin,avg_kwh,avg_therms",
        "-10,-100.00,30.00",
        "0,2250.00,205.00",
        "40,1000.00,100.00",
        "",
        "Total Energy Usage by Building Type (RDD):",
        "BUILDING TYPE,total_population,total_kwh,total_therms",
        "Commercial,20.00,4000.00,400.00",
        "Industrial,0.00,500.00,10.00",
        "Residential,110.00,1900.00,230.00",
    ]


def test_many_part_files_read_back_in_order(spark, workdir):
    import os

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        lines = spark.range(500).select(
            (F.col("id") + 1).cast("int").alias("position"), F.format_string("line %03d", F.col("id")).alias("line")
        ).repartition(7)
        write_text_parts(lines, f"{workdir}/many")
        parts = [p for p in os.listdir(f"{workdir}/many") if p.startswith("part-")]
        assert len(parts) > 1
        back = read_text_lines(spark, f"{workdir}/many").orderBy("line_no").collect()
        assert [r["line_no"] for r in back] == list(range(1, 501))
        assert [r["line"] for r in back] == [f"line {i:03d}" for i in range(500)]
    finally:
        spark.conf.set(key, before)


def test_results_are_plain_files_that_replace_earlier_ones(spark, workdir):
    import os

    path = f"{workdir}/age.csv"
    for value in ("1.00", "2.00"):
        lines = spark.createDataFrame([(1, f"0,{value}")], "position int, line string")
        write_formatted_csv(lines, path, ["age_bin", "avg_kwh"])
        assert open(path).read() == f"age_bin,avg_kwh\n0,{value}\n"
    assert {n for n in os.listdir(workdir) if not n.startswith(".")} == {"age.csv"}
