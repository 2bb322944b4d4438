"""Approximate aggregates against exact brute-force answers on the small tables."""

from __future__ import annotations

import math
from collections import defaultdict

from voltaframe.operators.approx import approx_distinct_communities, approx_median_by, approx_quantiles_by
from voltaframe.operators.typed import typed_clean_rows
from voltaframe.sources.tables import load_table


def clean_rows(spark, small_dir):
    return typed_clean_rows(load_table(spark, small_dir, "usage_records"))


def within_rank(values, got, target_rank):
    values = sorted(values)
    slack = max(1, math.floor(0.01 * len(values)))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target_rank) <= slack for r in ranks)


def test_distinct_communities_within_five_percent(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    exact = defaultdict(set)
    for r in clean.select("building_type", "community_area_name").collect():
        exact[r[0]].add(r[1])
        exact[None].add(r[1])
    got = {r["building_type"]: r["estimate"] for r in approx_distinct_communities(clean).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        assert abs(got[key] - len(names)) <= 0.05 * len(names)


def test_median_rank_within_one_percent(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    values = defaultdict(list)
    for r in clean.select("community_area_name", "kwh").collect():
        values[r[0]].append(r[1])
    for r in approx_median_by(clean, "community_area_name").collect():
        vals = values[r["community_area_name"]]
        assert r["rows"] == len(vals)
        assert within_rank(vals, r["median_kwh"], math.ceil(len(vals) / 2))


def test_quantile_ranks_within_one_percent(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    values = defaultdict(list)
    for r in clean.select("building_type", "kwh").collect():
        values[r[0]].append(r[1])
    out = approx_quantiles_by(clean, "building_type").collect()
    assert len(out) == 3 * len(values)
    for r in out:
        vals = values[r["building_type"]]
        assert within_rank(vals, r["kwh"], math.ceil(r["p"] * len(vals)))


def test_sketches_on_built_rows_with_a_hot_key(spark):
    import random

    from tests.edge_data import records_frame

    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        # Made-up rows: one community holds a third of them; rows repeat; some are unusable.
        community = "Hot" if i % 3 == 0 else f"C{rnd.randint(1, 60)}"
        kind = rnd.choice(["Residential", "Commercial", "residential"])
        rows.append((community, kind, str(rnd.randint(-50, 100000)), "10", None, "25"))
    rows += rows[:200]
    rows += [(None, "Residential", "5", "5", None, "5"), ("X", "Residential", "NaN", "5", None, "5")]
    clean = typed_clean_rows(records_frame(spark, rows))
    kept = [r for r in rows if r[0] is not None and r[2] != "NaN"]

    by_type = defaultdict(set)
    for c, t, *_ in kept:
        by_type[t].add(c)
        by_type[None].add(c)
    got = {r["building_type"]: r["estimate"] for r in approx_distinct_communities(clean).collect()}
    for key, names in by_type.items():
        assert abs(got[key] - len(names)) <= 0.05 * len(names)

    values = defaultdict(list)
    for c, _, k, *_ in kept:
        values[c].append(float(k))
    medians = {r["community_area_name"]: r for r in approx_median_by(clean, "community_area_name").collect()}
    assert medians["Hot"]["rows"] == len(values["Hot"])
    for c, vals in values.items():
        assert within_rank(vals, medians[c]["median_kwh"], math.ceil(len(vals) / 2))
