"""Shared pieces of the job entry points: logging and long-form result layout."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.operators.grouping import RESULTS
from voltaframe.sinks.files import fixed_line

log = logging.getLogger("voltaframe")

PREVIEW_ROWS = 5


def run_concurrently(actions: Sequence[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Submit independent Spark actions (such as writes of separate outputs) from
    several threads so their small jobs share the cluster instead of queueing."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def two_decimal_lines(results: DataFrame, with_population: bool) -> DataFrame:
    """Two-decimal text lines of long-form results: (result, position, line)."""
    measures = ["kwh", "therms"]
    key = F.coalesce(F.col("age_bin").cast("string"), F.col("group_key"))
    with_key = results.withColumn("__key", key)
    if with_population:
        line = F.when(
            F.col("result") == F.lit("building_type"),
            fixed_line("__key", ["population", *measures]),
        ).otherwise(fixed_line("__key", measures))
    else:
        line = fixed_line("__key", measures)
    return with_key.select("result", "position", line.alias("line"))


def log_previews(results: DataFrame, profile: str, n: int = PREVIEW_ROWS) -> None:
    """Show the first ``n`` rows of each result (a bounded take, not a collect)."""
    rows = results.filter(F.col("position") <= n).orderBy("result", "position").take(n * len(RESULTS))
    for r in rows:
        log.info("%s %s #%s: %s", profile, r["result"], r["position"], r["line"])


def cleaned_row_count(results: DataFrame) -> int:
    """Cleaned rows, read off the grouped results (every clean row has a community)."""
    row = results.filter(F.col("result") == F.lit("community")).agg(F.sum("rows")).first()
    return int(row[0] or 0)
