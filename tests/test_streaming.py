"""Streaming jobs: batches in any order, stops and restarts, exactly-once results."""

from __future__ import annotations

import pytest

from tests.edge_data import EDGE_ROWS, edge_lines, extract_line, lines_frame, records_frame
from voltaframe.operators.grouping import totals_by
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.operators.typed import typed_clean_rows
from voltaframe.plans.typed import avg_by_community
from voltaframe.streaming.positional_totals import run_type_totals
from voltaframe.streaming.typed_means import run_community_means


def as_dict(df, key, cols):
    return {r[key]: tuple(round(r[c], 9) for c in cols) for r in df.collect()}


def test_typed_means_survive_restart_and_count_each_row_once(spark, workdir):
    records = records_frame(spark, EDGE_ROWS * 3)
    source = f"{workdir}/source"
    # Two files arrive first, two more after a stop.
    parts = records.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{source}/part{i}")
    first = run_community_means(spark, f"{source}/*", f"{workdir}/state", f"{workdir}/out", max_files_per_trigger=1)
    assert first.count() > 0
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(f"{source}/part{i}")
    final = run_community_means(spark, f"{source}/*", f"{workdir}/state", f"{workdir}/out", max_files_per_trigger=1)
    again = run_community_means(spark, f"{source}/*", f"{workdir}/state", f"{workdir}/out")
    expected = avg_by_community(typed_clean_rows(records))
    exp = as_dict(expected, "community_area_name", ["avg_kwh", "avg_therms"])
    assert as_dict(final, "community_area_name", ["avg_kwh", "avg_therms"]) == exp
    assert as_dict(again, "community_area_name", ["avg_kwh", "avg_therms"]) == exp
    rows = {r["community_area_name"]: r["rows"] for r in final.collect()}
    assert sum(rows.values()) == typed_clean_rows(records).count()


def test_positional_totals_ignore_late_headers(spark, workdir):
    lines = edge_lines()
    data = lines_frame(spark, lines[1:])
    header_late = lines_frame(spark, [lines[0]])
    source = f"{workdir}/lines"
    data.write.parquet(f"{source}/a")
    header_late.write.parquet(f"{source}/b")
    out = run_type_totals(spark, f"{source}/*", f"{workdir}/state", f"{workdir}/out", max_files_per_trigger=1)
    expected = totals_by(positional_clean_rows(lines_frame(spark, lines)), "building_type", population="population")
    cols = ["total_population", "total_kwh", "total_therms"]
    assert as_dict(out, "building_type", cols) == as_dict(expected, "building_type", cols)


def test_positional_stream_stops_on_unparsable_measure(spark, workdir):
    bad = lines_frame(spark, [extract_line("A", "Residential", "n/a", "1", "1", "1")])
    bad.write.parquet(f"{workdir}/bad/a")
    with pytest.raises(Exception):
        run_type_totals(spark, f"{workdir}/bad/*", f"{workdir}/state", f"{workdir}/out")


def test_registered_streams_equal_batch_results(spark, small_dir):
    from voltaframe.plans import positional, typed
    from voltaframe.streaming.positional_totals import streaming_positional_totals
    from voltaframe.streaming.typed_means import streaming_typed_avg_by_community

    stream = as_dict(streaming_typed_avg_by_community(spark, small_dir), "community_area_name", ["avg_kwh", "avg_therms"])
    batch = as_dict(typed.typed_avg_by_community(spark, small_dir), "community_area_name", ["avg_kwh", "avg_therms"])
    assert stream == batch
    cols = ["total_population", "total_kwh", "total_therms"]
    stream_totals = as_dict(streaming_positional_totals(spark, small_dir), "building_type", cols)
    batch_totals = as_dict(positional.positional_totals_with_population(spark, small_dir), "building_type", cols)
    assert stream_totals == batch_totals
