"""The command line runs one query and shows its rows."""

from __future__ import annotations

from voltaframe.__main__ import QUERIES, main


def test_cli_shows_a_query(spark, small_dir, capsys):
    main(["typed_totals_by_building_type", small_dir, "--rows", "3"])
    out = capsys.readouterr().out
    assert "building_type" in out and "total_kwh" in out and "position" in out


def test_cli_names_only_known_queries():
    assert "typed_avg_by_community" in QUERIES and "positional_job" in QUERIES


def test_cli_explains_a_query(spark, small_dir, capsys):
    main(["typed_avg_by_age_bin", small_dir, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out
