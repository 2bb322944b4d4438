"""Landing extract files: each file once, whole, across stops and reruns."""

from __future__ import annotations

from tests.edge_data import edge_lines, lines_frame
from voltaframe.plans.landing import land_pending_files, read_landed
from voltaframe.sources.extract_csv import extract_csv_scan


def two_files(spark):
    a = lines_frame(spark, edge_lines(), "a.csv")
    b = lines_frame(spark, edge_lines()[:4], "b.csv")
    return a.unionByName(b)


def key_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_twice_adds_nothing(spark, workdir):
    lines = two_files(spark)
    assert land_pending_files(spark, lines, workdir) == 2
    assert land_pending_files(spark, lines, workdir) == 0
    assert key_rows(read_landed(spark, workdir)) == key_rows(extract_csv_scan(lines))


def test_stopped_batch_is_ignored_and_relanded(spark, workdir):
    lines = two_files(spark)
    # A stop after the data write but before the ledger entry leaves an
    # uncommitted batch folder behind.
    extract_csv_scan(lines).write.parquet(f"{workdir}/data/batch=stopped")
    assert read_landed(spark, workdir).count() == 0
    assert land_pending_files(spark, lines, workdir) == 2
    assert key_rows(read_landed(spark, workdir)) == key_rows(extract_csv_scan(lines))


def test_new_files_land_in_a_later_batch(spark, workdir):
    first = lines_frame(spark, edge_lines(), "a.csv")
    land_pending_files(spark, first, workdir)
    both = two_files(spark)
    assert land_pending_files(spark, both, workdir) == 1
    assert key_rows(read_landed(spark, workdir)) == key_rows(extract_csv_scan(both))


def test_scan_skips_first_line_and_blank_lines(spark):
    lines = lines_frame(spark, edge_lines()[:3] + ["", "  "], "a.csv")
    rows = extract_csv_scan(lines).collect()
    assert [r["line_no"] for r in rows] == [2, 3]
    assert rows[0]["census_block"] == 990310000000001


def test_census_block_reads_integers_and_integral_numbers(spark):
    from tests.edge_data import HEADER

    def line(block):
        fields = [""] * 73
        fields[0], fields[1], fields[2] = "A", block, "Residential"
        return ",".join(fields)

    lines = lines_frame(spark, [HEADER, line("990310000000001"), line(" 9.9031E14 "), line("12.5"), line("x")], "a.csv")
    got = [r["census_block"] for r in extract_csv_scan(lines).orderBy("line_no").collect()]
    assert got == [990310000000001, 990310000000000, None, None]


def test_scan_reads_nan_text_as_missing(spark):
    from tests.edge_data import HEADER, extract_line

    lines = lines_frame(spark, [HEADER, extract_line("A", "Residential", "NaN", " 1.5E3 ", "2", "NaN")], "a.csv")
    row = extract_csv_scan(lines).first()
    assert row["total_kwh"] is None and row["average_building_age"] is None
    assert row["total_therms"] == 1500.0 and row["total_population"] == 2.0
