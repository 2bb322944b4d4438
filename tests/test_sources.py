"""Reading extract files from storage, and the general line subtraction."""

from __future__ import annotations

from tests.edge_data import edge_lines, lines_frame
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.sources.extract_csv import extract_csv_scan, read_extract_csv_files
from voltaframe.sources.extract_lines import (
    header_line_filter,
    read_extract_text_files,
    subtract_header_lines,
    subtract_lines,
)


def write_files(workdir):
    for name, lines in (("a.csv", edge_lines()), ("b.csv", edge_lines()[:5])):
        with open(f"{workdir}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return f"{workdir}/*.csv"


def columns(rows):
    return sorted(tuple(r[1:]) for r in rows)


def test_csv_files_read_like_the_line_table(spark, workdir):
    pattern = write_files(workdir)
    from_files = read_extract_csv_files(spark, pattern).drop("source_file", "line_no").collect()
    table = lines_frame(spark, edge_lines(), "a.csv").unionByName(lines_frame(spark, edge_lines()[:5], "b.csv"))
    from_table = extract_csv_scan(table).drop("source_file", "line_no").collect()
    assert sorted(map(tuple, from_files), key=repr) == sorted(map(tuple, from_table), key=repr)


def test_text_files_feed_the_positional_profile(spark, workdir):
    pattern = write_files(workdir)
    lines = read_extract_text_files(spark, pattern)
    # The second file holds rows 1 to 4, of which the one without population drops.
    assert positional_clean_rows(lines).count() == 5 + 3


def test_subtract_lines_matches_header_filter_and_keeps_duplicates(spark):
    lines = lines_frame(spark, ["h", "x", "x", "h"])
    removed = lines.filter("line = 'h'")
    assert sorted(r["line"] for r in subtract_lines(lines, removed).collect()) == ["x", "x"]
    text = lines_frame(spark, edge_lines() + edge_lines()[1:3])
    by_join = subtract_lines(text, text.join(header_line_filter(text), ["line_id", "source_file", "line_no"]))
    assert sorted(r["line_id"] for r in by_join.collect()) == sorted(r["line_id"] for r in subtract_header_lines(text).collect())


def test_typed_job_reads_csv_files(spark, workdir):
    from voltaframe.plans.extract import typed_job, typed_extract_rows
    from voltaframe.plans.typed import long_output, typed_results

    pattern = write_files(workdir)
    from_files = typed_job(spark, workdir, output_dir=f"{workdir}/out", input_path=pattern).collect()
    table = lines_frame(spark, edge_lines(), "a.csv").unionByName(lines_frame(spark, edge_lines()[:5], "b.csv"))
    expected = long_output(typed_results(typed_extract_rows(table))).collect()
    assert sorted(map(tuple, from_files)) == sorted(map(tuple, expected))
