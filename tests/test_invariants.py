"""Properties that hold for any input: totals add up, doubling, repartitioning, agreement."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.edge_data import EDGE_ROWS, extract_line, lines_frame, records_frame
from voltaframe.operators.grouping import three_results
from voltaframe.operators.positional import positional_clean_rows
from voltaframe.operators.typed import typed_clean_rows
from voltaframe.plans.extract import typed_extract_rows
from voltaframe.sources.tables import load_table


def as_map(df):
    return {(r["result"], r["group_key"]): (r["rows"], round(r["kwh"], 6), round(r["therms"], 6)) for r in df.collect()}


def typed_three(clean):
    return three_results(clean, "community_area_name", "building_type", "average_building_age")


def test_type_totals_add_up_to_clean_total(spark, small_dir):
    clean = typed_clean_rows(load_table(spark, small_dir, "usage_records"))
    totals = typed_three(clean).filter(F.col("result") == "building_type").agg(F.sum("kwh"), F.sum("rows")).first()
    overall = clean.agg(F.sum("kwh"), F.count(F.lit(1))).first()
    assert round(totals[0], 3) == round(overall[0], 3) and totals[1] == overall[1]


def test_doubling_input_doubles_sums_and_keeps_means(spark, small_dir):
    clean = typed_clean_rows(load_table(spark, small_dir, "usage_records"))
    once = as_map(typed_three(clean))
    twice = as_map(typed_three(clean.unionByName(clean)))
    for key, (rows, kwh, therms) in once.items():
        rows2, kwh2, therms2 = twice[key]
        assert rows2 == 2 * rows
        if key[0] == "building_type":
            assert abs(kwh2 - 2 * kwh) <= 1e-6 * max(1.0, abs(kwh))
        else:
            assert abs(kwh2 - kwh) <= 1e-6 * max(1.0, abs(kwh))


def test_repartitioning_changes_nothing(spark, small_dir):
    clean = typed_clean_rows(load_table(spark, small_dir, "usage_records"))
    assert as_map(typed_three(clean)) == as_map(typed_three(clean.repartition(17)))


def test_profiles_agree_on_complete_unquoted_input(spark):
    complete = [r for r in EDGE_ROWS if all(v is not None for v in r)]
    lines = lines_frame(spark, [extract_line(*r) for r in complete])
    header = lines_frame(spark, ["COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE"], "edge.csv")
    text = header.unionByName(lines.withColumn("line_no", F.col("line_no") + 1))
    typed = as_map(typed_three(typed_extract_rows(text)))
    positional = as_map(three_results(positional_clean_rows(text), "community", "building_type", "building_age"))
    records = as_map(typed_three(typed_clean_rows(records_frame(spark, complete))))
    assert typed == positional == records


def test_quarantine_and_clean_rows_partition_the_input(spark, small_dir):
    from voltaframe.operators.positional import classify_lines
    from voltaframe.operators.typed import typed_rejected_rows

    lines = load_table(spark, small_dir, "usage_lines")
    classified = classify_lines(lines)
    unused = {r[0] for r in classified.filter("reason IS NOT NULL").select("line_id").collect()}
    used = {r[0] for r in positional_clean_rows(lines).select("line_id").collect()}
    assert not unused & used
    assert unused | used == {r[0] for r in lines.select("line_id").collect()}

    records = load_table(spark, small_dir, "usage_records")
    assert typed_clean_rows(records).count() + typed_rejected_rows(records).count() == records.count()
