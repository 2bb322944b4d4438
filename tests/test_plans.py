"""Physical plans: pruned and filtered scans, map-side aggregation, no Python evaluation."""

from __future__ import annotations

import re

from voltaframe.operators.grouping import means_by, three_results
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.operators.typed import typed_clean_rows
from voltaframe.sources.tables import load_table


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_typed_means_prune_columns_and_push_filters(spark, small_dir):
    df = means_by(typed_clean_rows(load_table(spark, small_dir, "usage_records")), "community_area_name")
    text = formatted(df)
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "kwh_jan" not in scan and "building_subtype" not in scan and "loaded_at" not in scan
    assert "IsNotNull(community_area_name)" in text and "IsNotNull(average_building_age)" in text
    assert "partial_avg" in text
    assert "EvalPython" not in text


def test_three_results_share_one_shuffle(spark, small_dir):
    clean = typed_clean_rows(load_table(spark, small_dir, "usage_records"))
    df = three_results(clean, "community_area_name", "building_type", "average_building_age")
    text = formatted(df)
    assert exchanges(text) == 1
    assert "partial_sum" in text and "partial_count" in text


def test_positional_profile_stays_in_the_jvm(spark, small_dir):
    df = means_by(positional_clean_rows(load_table(spark, small_dir, "usage_lines")), "community")
    text = formatted(df)
    assert "EvalPython" not in text and "partial_avg" in text
    # The header removal is a filter: the only exchange is the aggregation's.
    assert exchanges(text) == 1


def test_profile_comparison_reads_the_text_once(spark, small_dir):
    from voltaframe.plans.extract import compare_profiles

    text = formatted(compare_profiles(load_table(spark, small_dir, "usage_lines")))
    assert exchanges(text) == 1
    assert len(re.findall(r"^\(\d+\) Scan", text, flags=re.M)) == 1
