"""Shuffle partitions sized from stored bytes."""

from __future__ import annotations

from voltaframe.tuning import MIN_SHUFFLE_PARTITIONS, TARGET_PARTITION_BYTES, shuffle_partitions_for, stored_bytes


def test_partition_count_grows_with_bytes():
    assert shuffle_partitions_for(0) == MIN_SHUFFLE_PARTITIONS
    assert shuffle_partitions_for(1000 * TARGET_PARTITION_BYTES + 1) == 1001


def test_stored_bytes_counts_files(spark, workdir):
    with open(f"{workdir}/a.txt", "w") as fh:
        fh.write("x" * 1234)
    assert stored_bytes(spark, workdir) == 1234


def test_tune_for_input_sets_partitions_from_the_tables(spark, small_dir):
    from voltaframe.tuning import tune_for_input

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        settings = tune_for_input(spark, small_dir)
        assert spark.conf.get(key) == settings[key] == str(MIN_SHUFFLE_PARTITIONS)
        assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    finally:
        spark.conf.set(key, before)
