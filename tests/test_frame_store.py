"""Positions stored by frame: pairs need no shuffle, also in a later session."""

from __future__ import annotations

from pitchtrace.operators import spread
from pitchtrace.sources import frame_store
from pitchtrace.sources.tables import read_table


def test_pairs_without_a_shuffle(spark, data_root, scratch_dir):
    seen = read_table(spark, f"{data_root}/odd", "trackable_object")
    expected = spread.weighted_pairs(seen)
    path, before = f"{scratch_dir}/positions", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    written = frame_store.write_positions(spread.weighted_positions(seen), "stored_positions", path, 5)
    opened = frame_store.open_positions(spark, "opened_positions", path, 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for positions in (written, opened):
            pairs = spread.pairs_of_positions(positions)
            assert pairs.count() == expected.count() > 0
            assert pairs.exceptAll(expected).isEmpty()
            plan = pairs._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert "Exchange" in expected._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_bucket_stays_small_however_large_the_table():
    for rows in (0, 10, 12_000_001, 600_000_000):
        buckets = frame_store.buckets_for(rows, 12)
        assert buckets >= 12 and rows / buckets <= 1_000_000
