"""Repeated rows come back in full, and all windows that tie are kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchtrace.operators.copies import expand_copies
from pitchtrace.operators.movement import most_intense_windows, step_distance

OBSERVATION = "match_id string, frame long, trackable_object long, track_id long, x double, y double, z double"


def test_a_row_copied_a_million_times(spark):
    rows = spark.createDataFrame([("a", 1_000_000), ("b", 1), ("c", 10_001)], "name string, copies long")
    out = expand_copies(rows, "copies", ["name"])
    found = {r["name"]: r for r in out.groupBy("name").agg(
        F.count("*").alias("rows"), F.min("copy").alias("first"), F.max("copy").alias("last"),
        F.countDistinct("copy").alias("numbers")).collect()}
    for name, copies in (("a", 1_000_000), ("b", 1), ("c", 10_001)):
        r = found[name]
        assert (r["rows"], r["first"], r["last"], r["numbers"]) == (copies, 1, copies, copies)


def test_steps_of_repeated_rows(spark):
    rows = [("m", 1, 7, 1, 0.0, 0.0, None)] * 3 + [("m", 2, 7, 1, 3.0, 4.0, None)] * 2
    found = sorted((r["frame"], r["distance"]) for r in step_distance(spark.createDataFrame(rows, OBSERVATION)).collect()
                   if r["distance"] is not None)
    assert found == [(1, 0.0), (1, 0.0), (2, 0.0), (2, 5.0)]


def test_every_window_of_an_object_that_never_moves_ties(spark):
    rows = [("m", f, 7, 1, 1.0, 1.0, None) for f in range(40_000, 40_500)] + [("m", 5, 8, 2, 1.0, 1.0, None)]
    found = most_intense_windows(spark.createDataFrame(rows, OBSERVATION)).collect()
    assert sorted(r["frame"] for r in found) == list(range(40_000, 40_500))
    assert {r["max_distance"] for r in found} == {0.0}
