"""Reports over all observations move them as seldom as they can, and still give every row."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pitchtrace.operators import quality
from pitchtrace.operators.movement import step_distance
from pitchtrace.operators.spread import pairwise_distances
from pitchtrace.plans import jobs

OBSERVATION = "match_id string, frame long, trackable_object long, track_id long, x double, y double, z double"


def _final_plan(spark, df) -> str:
    """The plan as it ran, with joins that don't broadcast by size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffles(plan: str) -> list[str]:
    return re.findall(r"(?<!\], )Exchange hashpartitioning\(([^)]*)\)", re.sub(r"#\d+L?", "", plan))


def test_clashes_are_counted_without_repeating_rows(spark, data_root):
    plan = _final_plan(spark, jobs.observation_clashes(spark, f"{data_root}/sf0.001"))
    assert "Expand" not in plan and len(_shuffles(plan)) == 2


def test_clashes(spark):
    rows = ([("m", 1, 7, 1, 0.0, 0.0, None)] * 2 + [("m", 1, 7, 2, 0.0, 0.0, None), ("m", 1, 7, None, None, 0.0, None)]
            + [("m", 2, 7, None, None, None, None)] * 2 + [("m", 3, 7, 1, 0.0, 0.0, None), ("m", 1, None, 1, 0.0, 0.0, None)])
    found = quality.observation_clashes(spark.createDataFrame(rows, OBSERVATION))
    assert sorted(map(tuple, found.collect())) == [("m", 1, 7, 4, 2, 2), ("m", 2, 7, 2, 0, 1)]


@pytest.mark.parametrize("name", ["pairwise_distances", "intensity_series"])
def test_rows_with_few_copies_are_not_dealt_out_again(spark, data_root, name):
    plan = _final_plan(spark, getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "block_start" not in plan


def test_rows_with_many_copies(spark):
    rows = [("m", 1, 7, 1, 0.0, 0.0, None)] * 150 + [("m", 1, 8, 2, 3.0, 4.0, None)] * 150 + [("m", 2, 7, 1, 3.0, 4.0, None)] * 2
    seen = spark.createDataFrame(rows, OBSERVATION)
    pairs = pairwise_distances(seen).groupBy("frame", "object_a", "object_b", "distance").count().collect()
    assert [tuple(r) for r in pairs] == [(1, 7, 8, 5.0, 22_500)]
    often = seen.where("frame = 1 and trackable_object = 7").crossJoin(spark.range(100)).drop("id")
    steps = step_distance(often.unionByName(seen.where("frame = 2"))).groupBy("frame", "distance").agg(F.count("*"))
    assert sorted(map(tuple, steps.collect()), key=str) == [(1, 0.0, 14_999), (1, None, 1), (2, 0.0, 1), (2, 5.0, 1)]


def test_repairs_deal_observations_out_by_track_and_by_object(spark, data_root):
    plan = _final_plan(spark, jobs.clean_observations(spark, f"{data_root}/sf0.001"))
    assert len(_shuffles(plan)) == 2


def test_season_totals_read_observations_once(spark, data_root):
    plan = _final_plan(spark, jobs.player_season(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"FileScan parquet.*trackable_object\.parquet", plan)) == 1
