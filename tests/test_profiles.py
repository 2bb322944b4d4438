"""Both cleaning profiles on the small edge extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.edge_data import EDGE_ROWS, edge_lines, extract_line, lines_frame, records_frame
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.operators.typed import typed_clean_rows, typed_rejected_rows
from voltaframe.plans.extract import typed_extract_rows
from voltaframe.plans.positional import positional_results
from voltaframe.plans.typed import typed_results


def by_result(results, with_population=False):
    out = {}
    for r in results.orderBy("result", "position").collect():
        key = str(r["age_bin"]) if r["result"] == "age_bin" else r["group_key"]
        values = (r["population"], r["kwh"], r["therms"]) if with_population and r["result"] == "building_type" else (r["kwh"], r["therms"])
        out.setdefault(r["result"], []).append((key, *values))
    return out


def test_positional_profile_on_edge_file(spark):
    clean = positional_clean_rows(lines_frame(spark, edge_lines()))
    assert clean.count() == 5
    res = by_result(positional_results(clean), with_population=True)
    assert res["community"] == [("Oakland", 200.0, 20.0), ("Alpha", 2000.0, 200.0)]
    assert res["age_bin"] == [("-10", -100.0, 30.0), ("0", 2250.0, 205.0), ("40", 1000.0, 100.0)]
    assert res["building_type"] == [
        ("Commercial", 20.0, 4000.0, 400.0),
        ("Industrial", 0.0, 500.0, 10.0),
        ("Residential", 110.0, 1900.0, 230.0),
    ]


def test_typed_profile_on_edge_text(spark):
    clean = typed_extract_rows(lines_frame(spark, edge_lines()))
    assert clean.count() == 6
    res = by_result(typed_results(clean))
    assert res["community"] == [("O'Hare", 3000.0, 50.0), ("Alpha", 2000.0, 200.0), ("Oakland", 200.0, 20.0)]
    assert res["age_bin"] == [("-10", -100.0, 30.0), ("0", 2250.0, 205.0), ("10", 3000.0, 50.0), ("40", 1000.0, 100.0)]
    assert res["building_type"] == [("Commercial", 7000.0, 450.0), ("Residential", 1900.0, 230.0), ("Industrial", 500.0, 10.0)]


def test_typed_profile_on_records(spark):
    records = records_frame(spark, EDGE_ROWS)
    clean = typed_clean_rows(records)
    assert clean.count() == 6
    rejected = typed_rejected_rows(records)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["bad_age", "bad_kwh", "bad_therms", "missing_community", "missing_type"]
    assert clean.count() + rejected.count() == records.count()


def test_typed_reads_padded_scientific_and_drops_junk(spark):
    rows = [
        ("A", "Residential", " 1.5E3 ", "10", None, "5"),
        ("A", "Residential", "n/a", "10", None, "5"),
        ("A", "Residential", "12,345", "10", None, "5"),
        ("A", "Residential", "NaN", "10", None, "5"),
        ("A", "residential", "-20", "0", None, "5"),
        ("A", "Residential", "5", "5", None, "NaN"),
    ]
    clean = typed_clean_rows(records_frame(spark, rows)).orderBy("record_id").collect()
    assert [(r["building_type"], r["kwh"]) for r in clean] == [("Residential", 1500.0), ("residential", -20.0)]


@pytest.mark.parametrize("bad", ["n/a", " ", '"12"'])
def test_positional_profile_stops_on_unparsable_measure(spark, bad):
    lines = edge_lines()[:2] + [extract_line("Alpha", "Residential", bad, "1", "1", "1")]
    clean = positional_clean_rows(lines_frame(spark, lines))
    with pytest.raises(Exception, match="does not parse"):
        clean.count()


def test_positional_nan_measure_makes_group_nan(spark):
    import math

    lines = [edge_lines()[0], extract_line("A", "Residential", "NaN", "1", "1", "1"), extract_line("A", "Residential", "2", "1", "1", "1")]
    res = positional_results(positional_clean_rows(lines_frame(spark, lines)))
    community = res.filter(F.col("result") == "community").first()
    assert math.isnan(community["kwh"]) and community["therms"] == 1.0


def test_quoted_keys_differ_between_profiles(spark):
    lines = [edge_lines()[0], extract_line('"Alpha, East"', "Residential", "10", "1", "1", "1")]
    typed = typed_extract_rows(lines_frame(spark, lines)).select("community_area_name").first()[0]
    positional = positional_clean_rows(lines_frame(spark, lines)).select("community").first()[0]
    assert typed == "Alpha, East"
    assert positional == '"Alpha, East"'


def test_repeated_header_lines_are_all_removed_and_repeats_kept(spark):
    lines = edge_lines()[:2] + [edge_lines()[0], edge_lines()[1]]
    clean = positional_clean_rows(lines_frame(spark, lines))
    assert clean.count() == 2


def test_file_summary_and_quarantine_on_edge_file(spark):
    from voltaframe.operators.positional import malformed_line_report
    from voltaframe.plans.extract import compare_profiles, file_summary

    lines = lines_frame(spark, edge_lines() + [""])
    summary = file_summary(lines).first()
    assert (summary["lines"], summary["header_lines"], summary["blank_lines"]) == (15, 2, 1)
    assert (summary["typed_rows"], summary["positional_rows"]) == (6, 5)
    reasons = sorted(r["reason"] for r in malformed_line_report(lines).collect())
    # A missing age is a trailing empty field, so that line has too few fields.
    assert reasons == ["header"] * 2 + ["missing_required"] * 5 + ["too_few_fields"] * 3
    gap = {(r["result"], r["group_key"]): r for r in compare_profiles(lines_frame(spark, edge_lines())).collect()}
    assert gap[("community", "O'Hare")]["positional_rows"] is None
    assert gap[("community", "O'Hare")]["typed_rows"] == 1
    assert gap[("building_type", "Commercial")]["typed_kwh"] == 7000.0
    assert gap[("building_type", "Commercial")]["positional_kwh"] == 4000.0


def test_quoted_number_reads_in_typed_profile_only(spark):
    lines = [edge_lines()[0], extract_line("Alpha", "Residential", '"12"', "1", "1", "1")]
    typed = typed_extract_rows(lines_frame(spark, lines)).select("kwh").first()[0]
    assert typed == 12.0
    with pytest.raises(Exception, match="does not parse"):
        positional_clean_rows(lines_frame(spark, lines)).count()
