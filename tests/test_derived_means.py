"""Means and ratios of small made-up tables, worked out by hand."""

from __future__ import annotations

import datetime as dt

from voltaframe.plans import typed


def test_community_means_use_the_latest_version(spark, workdir):
    day = lambda n: dt.datetime(2011, 1, n)
    rows = [
        (1, day(1), "Loop", "Home", "100", "1", 1.0, 5.0),
        (1, day(2), "Loop", "Home", "300", "3", 1.0, 5.0),
        (1, day(2), "Loop", "Home", "300", "3", 1.0, 5.0),
        (2, day(1), "Loop", "Home", "500", "5", None, 5.0),
        (3, day(1), "Park", "Home", "900", "9", 1.0, 5.0),
        (3, day(3), "Park", "Home", "n/a", "9", 1.0, 5.0),
        (4, day(1), "Hill", "Home", "700", "7", 1.0, 5.0),
    ]
    schema = (
        "record_id long, loaded_at timestamp, community_area_name string, building_type string, "
        "total_kwh string, total_therms string, total_population double, average_building_age double"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/usage_records.parquet")
    got = typed.typed_avg_by_community_latest(spark, workdir).orderBy("position").collect()
    # Park's latest version has no readable kWh.
    assert [tuple(r) for r in got] == [("Hill", 1, 700.0, 7.0, 1), ("Loop", 2, 400.0, 4.0, 2)]


def test_use_per_resident_needs_a_known_population(spark):
    rows = [("Loop", 10.0, 100.0, 20.0), ("Loop", 30.0, 100.0, 20.0), ("Loop", None, 999.0, 999.0), ("Park", 0.0, 5.0, 5.0)]
    clean = spark.createDataFrame(rows, "community_area_name string, total_population double, kwh double, therms double")
    got = {r[0]: tuple(r)[1:] for r in typed.use_per_capita(clean).collect()}
    assert got == {"Loop": (2, 40.0, 5.0, 1.0), "Park": (1, 0.0, None, None)}


def test_missing_months_leave_the_means_alone(spark):
    names = [f"{p}_{m}" for m in typed.MONTHS for p in ("kwh", "therm")]
    rows = [("Home", *[10.0] * 24), ("Home", None, *[20.0] * 23)]
    clean = spark.createDataFrame(rows, "building_type string, " + ", ".join(f"{n} double" for n in names))
    got = {r.month: (r.kwh_readings, r.avg_kwh, r.therms_readings, r.avg_therms) for r in typed.monthly_profile(clean).collect()}
    assert len(got) == 12
    assert got[1] == (1, 10.0, 2, 15.0) and got[12] == (2, 15.0, 2, 15.0)
