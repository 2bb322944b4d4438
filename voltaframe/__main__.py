"""Command line: ``python -m voltaframe QUERY DATA_DIR [--rows N] [--explain]``.

Runs one query over the tables in DATA_DIR on the session that
``SparkSession.builder`` provides (spark-submit or a local master) and shows
its rows. Jobs that write files put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from voltaframe.plans import audits, charts, deliveries, extract, landing, overview, positional, typed
from voltaframe.streaming import positional_totals, typed_means

QUERIES = {
    "typed_avg_by_community": typed.typed_avg_by_community,
    "typed_avg_by_age_bin": typed.typed_avg_by_age_bin,
    "typed_totals_by_building_type": typed.typed_totals_by_building_type,
    "typed_job_records": typed.typed_job_records,
    "typed_rejected_rows": typed.typed_rejected_rows,
    "latest_record_versions": typed.latest_record_versions,
    "typed_avg_by_community_latest": typed.typed_avg_by_community_latest,
    "age_energy_correlation": typed.age_energy_correlation,
    "format_magnitude": typed.format_magnitude,
    "community_use_per_capita": typed.community_use_per_capita,
    "monthly_use_profile": typed.monthly_use_profile,
    "approx_distinct_communities": typed.approx_distinct_communities,
    "approx_median_kwh_by_community": typed.approx_median_kwh_by_community,
    "approx_kwh_quantiles_by_building_type": typed.approx_kwh_quantiles_by_building_type,
    "positional_avg_by_community": positional.positional_avg_by_community,
    "positional_avg_by_age_bin": positional.positional_avg_by_age_bin,
    "positional_totals_with_population": positional.positional_totals_with_population,
    "positional_job": positional.positional_job,
    "malformed_line_report": positional.malformed_line_report,
    "typed_job": extract.typed_job,
    "profile_gap": extract.profile_gap,
    "extract_file_summary": extract.extract_file_summary,
    "land_extract_files": landing.land_extract_files,
    "group_count": overview.group_count,
    "top_n_previews": overview.top_n_previews,
    "chart_tables_job": charts.chart_tables_job,
    "positional_to_charts": charts.positional_to_charts,
    "chart_tables_from_folder": charts.chart_tables_from_folder,
    "archived_run_changes": charts.archived_run_changes,
    "energy_use_drivers": audits.energy_use_drivers,
    "high_intensity_records": audits.high_intensity_records,
    "monthly_total_mismatches": audits.monthly_total_mismatches,
    "merge_extract_deliveries": deliveries.merge_extract_deliveries,
    "streaming_typed_avg_by_community": typed_means.streaming_typed_avg_by_community,
    "streaming_positional_totals": positional_totals.streaming_positional_totals,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the query and show its rows."""
    parser = argparse.ArgumentParser(prog="python -m voltaframe", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"voltaframe {args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
