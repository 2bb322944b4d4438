"""Whole jobs over a small data folder that the test writes itself."""

from __future__ import annotations

import os

import pytest

from tests.edge_data import EDGE_ROWS, edge_lines, lines_frame, records_frame
from voltaframe.plans import extract, positional, typed
from voltaframe.plans.resume import positional_outputs, resume_positional_job, stale_attempts
from voltaframe.sinks.files import read_text_lines


@pytest.fixture()
def data_dir(spark, workdir):
    lines_frame(spark, edge_lines()).write.parquet(f"{workdir}/usage_lines.parquet")
    records_frame(spark, EDGE_ROWS).write.parquet(f"{workdir}/usage_records.parquet")
    return workdir


def read_lines(spark, folder):
    return [r["line"] for r in read_text_lines(spark, folder).orderBy("line_no").collect()]


def test_positional_job_writes_every_output(spark, data_dir, workdir):
    results, folder = positional.run_positional_job(spark, data_dir, output_dir=f"{workdir}/out")
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == sorted([*positional_outputs(), positional.INPUT_RECORD])
    assert read_lines(spark, f"{folder}/avg_usage_by_community_rdd") == ["Oakland,200.00,20.00", "Alpha,2000.00,200.00"]
    assert read_lines(spark, f"{folder}/avg_usage_by_community_rdd.csv")[0] == "COMMUNITY AREA NAME,avg_kwh,avg_therms"
    report = read_lines(spark, f"{folder}/analysis_results_rdd.txt")
    assert report[0] == "Average Energy Usage by Community Area (RDD):" and report.count("") == 2
    csv_before = os.path.getmtime(f"{folder}/avg_usage_by_community_rdd.csv")
    with pytest.raises(FileExistsError):
        positional.run_positional_job(spark, data_dir, output_dir=f"{workdir}/out")
    assert os.path.getmtime(f"{folder}/avg_usage_by_community_rdd.csv") == csv_before


def test_typed_jobs_write_csvs_and_report(spark, data_dir, workdir):
    out = typed.typed_job_records(spark, data_dir, output_dir=f"{workdir}/records").collect()
    assert {r["result"] for r in out} == {"community", "age_bin", "building_type"}
    typed_text = extract.typed_job(spark, data_dir, output_dir=f"{workdir}/text").collect()
    assert sorted(tuple(r) for r in out) == sorted(tuple(r) for r in typed_text)
    csv = read_lines(spark, f"{workdir}/text/usage_by_building_type_local")
    assert csv[0] == "BUILDING TYPE,total_kwh,total_therms"
    assert csv[1].startswith("Commercial,7000.0,450.0")
    report = read_lines(spark, f"{workdir}/text/analysis_results.txt")
    assert report[:3] == ["Average Energy Usage by Community Area:", "COMMUNITY AREA NAME,avg_kwh,avg_therms", "O'Hare,3000.00,50.00"]


def test_resume_completes_only_missing_outputs(spark, data_dir, workdir):
    _, folder = positional.run_positional_job(spark, data_dir, output_dir=f"{workdir}/full")
    expected = {name: read_lines(spark, f"{folder}/{name}") for name in positional_outputs()}
    first = {r["output"]: r["status"] for r in resume_positional_job(spark, data_dir, f"{workdir}/resumed").collect()}
    assert set(first.values()) == {"written"}
    again = {r["output"]: r["status"] for r in resume_positional_job(spark, data_dir, f"{workdir}/resumed").collect()}
    assert set(again.values()) == {"kept"}
    for name in positional_outputs():
        assert read_lines(spark, f"{workdir}/resumed/{name}") == expected[name]
    assert stale_attempts(spark, f"{workdir}/resumed") == []


def test_resume_after_a_stop_and_after_new_input(spark, data_dir, workdir):
    _, folder = positional.run_positional_job(spark, data_dir, output_dir=f"{workdir}/out")
    expected = {name: read_lines(spark, f"{folder}/{name}") for name in positional_outputs()}
    # A stop while this output is written leaves part files without the completion marker.
    stopped = "avg_usage_by_community_rdd"
    os.remove(f"{folder}/{stopped}/_SUCCESS")
    status = dict(map(tuple, resume_positional_job(spark, data_dir, folder).collect()))
    assert {name for name, s in status.items() if s == "written"} == {stopped}
    assert len(status) == len(expected) and len(stale_attempts(spark, folder)) == 1
    assert {name: read_lines(spark, f"{folder}/{name}") for name in expected} == expected

    lines_frame(spark, edge_lines()[:3]).write.mode("append").parquet(f"{data_dir}/usage_lines.parquet")
    status = dict(map(tuple, resume_positional_job(spark, data_dir, folder).collect()))
    assert set(status.values()) == {"written"} and len(status) == len(expected)
    _, fresh = positional.run_positional_job(spark, data_dir, output_dir=f"{workdir}/fresh")
    for name in expected:
        assert read_lines(spark, f"{folder}/{name}") == read_lines(spark, f"{fresh}/{name}")


def test_positional_queries_stop_on_a_bad_measure(spark, workdir):
    from tests.edge_data import extract_line
    from voltaframe.plans import overview

    # A made-up kept line whose kWh field is not a number.
    lines = edge_lines() + [extract_line("Alpha", "Residential", "n/a", "1", "1", "1")]
    lines_frame(spark, lines).write.parquet(f"{workdir}/usage_lines.parquet")
    records_frame(spark, EDGE_ROWS).write.parquet(f"{workdir}/usage_records.parquet")
    for query in (positional.positional_clean_row_count, positional.positional_avg_by_age_bin, overview.group_count):
        with pytest.raises(Exception, match="does not parse"):
            query(spark, workdir).collect()
    with pytest.raises(Exception, match="does not parse"):
        positional.run_positional_job(spark, workdir, output_dir=f"{workdir}/out")
    summary = extract.extract_file_summary(spark, workdir).first()
    assert summary["positional_rows"] == 5


def test_positional_job_reads_extract_text_files(spark, data_dir, workdir):
    with open(f"{workdir}/extract.csv", "w") as fh:
        fh.write("\n".join(edge_lines()) + "\n")
    results, folder = positional.run_positional_job(
        spark, data_dir, output_dir=f"{workdir}/from_text", input_path=f"{workdir}/extract.csv"
    )
    from_table, _ = positional.run_positional_job(spark, data_dir, output_dir=f"{workdir}/from_table")
    assert sorted(map(tuple, positional.long_output(results).collect())) == sorted(
        map(tuple, positional.long_output(from_table).collect())
    )
    assert read_lines(spark, f"{folder}/usage_by_building_type_and_population_rdd")[0] == "Commercial,20.00,4000.00,400.00"


def test_profile_gap_stops_on_a_bad_positional_measure(spark, workdir):
    from tests.edge_data import extract_line

    # A made-up kept line whose therms field is not a number.
    lines = edge_lines() + [extract_line("Alpha", "Residential", "5", "x", "1", "1")]
    lines_frame(spark, lines).write.parquet(f"{workdir}/usage_lines.parquet")
    with pytest.raises(Exception, match="does not parse"):
        extract.profile_gap(spark, workdir).collect()
