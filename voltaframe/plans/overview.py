"""Queries that look at both profiles' results together, and the file round trips
of the typed outputs and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.operators import positional as pos_ops
from voltaframe.operators import typed as typed_ops
from voltaframe.operators.grouping import RESULT_AGE_BIN, RESULTS, three_results
from voltaframe.plans.common import PREVIEW_ROWS, two_decimal_lines
from voltaframe.plans.positional import positional_results, positional_sections
from voltaframe.plans.profiles import TYPED_FOLDERS, TYPED_HEADERS
from voltaframe.plans.typed import typed_results, typed_sections
from voltaframe.sinks.files import read_single_csv, read_text_lines, write_report, write_single_csv
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder


def _typed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_ops.typed_clean_rows(load_table(spark, data_dir, "usage_records"))


def _positional_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_ops.positional_clean_rows(load_table(spark, data_dir, "usage_lines"))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups in each of the six results (three per profile); 0 where nothing is kept."""
    typed = three_results(_typed_clean(spark, data_dir), "community_area_name", "building_type", "average_building_age")
    positional = three_results(
        _positional_clean(spark, data_dir), "community", "building_type", "building_age", population="population"
    )
    counts = [
        df.groupBy("result").agg(F.count(F.lit(1)).alias("groups")).select(
            F.lit(profile).alias("profile"), "result", "groups"
        )
        for profile, df in (("typed", typed), ("positional", positional))
    ]
    pairs = F.array(*(F.struct(F.lit(p).alias("profile"), F.lit(r).alias("result")) for p in ("typed", "positional") for r in RESULTS))
    found = counts[0].unionByName(counts[1])
    return (
        spark.range(1)
        .select(F.inline(pairs))
        .join(found, ["profile", "result"], "left")
        .select("profile", "result", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"))
    )


def top_n_previews(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of each sorted result under both profiles."""
    typed = typed_results(_typed_clean(spark, data_dir)).withColumn("population", F.lit(None).cast("double"))
    positional = positional_results(_positional_clean(spark, data_dir))
    out = []
    for profile, df in (("typed", typed), ("positional", positional)):
        key = F.when(F.col("result") == RESULT_AGE_BIN, F.col("age_bin").cast("string")).otherwise(F.col("group_key"))
        out.append(
            df.filter(F.col("position") <= n).select(
                F.lit(profile).alias("profile"),
                "result",
                "position",
                key.alias("group_key"),
                "population",
                "kwh",
                "therms",
            )
        )
    return out[0].unionByName(out[1])


def write_single_csv_query(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each typed result as one CSV with a header, then read the files back."""
    folder = output_dir or new_run_folder(spark, "write_single_csv")
    results = typed_results(_typed_clean(spark, data_dir))
    out = []
    for r in RESULTS:
        key = "age_bin" if r == RESULT_AGE_BIN else "group_key"
        target = f"{folder}/{TYPED_FOLDERS[r]}"
        header = TYPED_HEADERS[r]
        write_single_csv(results.filter(F.col("result") == r), target, header, [key, "kwh", "therms"])
        back = read_single_csv(spark, target, header)
        out.append(
            back.select(
                F.lit(TYPED_FOLDERS[r]).alias("folder"),
                "row_no",
                F.col(header[0]).alias("group_key"),
                F.col(header[1]).cast("double").alias("kwh"),
                F.col(header[2]).cast("double").alias("therms"),
            )
        )
    return out[0].unionByName(out[1]).unionByName(out[2])


def write_report_query(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed and positional reports and read them back line by line."""
    folder = output_dir or new_run_folder(spark, "write_report")
    typed = two_decimal_lines(typed_results(_typed_clean(spark, data_dir)), with_population=False)
    positional = two_decimal_lines(positional_results(_positional_clean(spark, data_dir)), with_population=True)
    out = []
    for profile, sections in (("typed", typed_sections(typed)), ("positional", positional_sections(positional))):
        target = f"{folder}/{profile}_report.txt"
        write_report(spark, sections, target)
        out.append(read_text_lines(spark, target).select(F.lit(profile).alias("profile"), "line_no", "line"))
    return out[0].unionByName(out[1])
