"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from pitchtrace.plans import jobs

ANALYTICS = ("most_intense_5_minutes", "highest_spread_2_minutes", "highest_spread_sql", "peak_intensity",
             "rolling_distance", "spread_by_window", "intensity_series", "distance_covered",
             "pairwise_distances", "observation_clashes", "duplicate_frames")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_player_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.peak_intensity(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNull(z)]" in plan
    assert "ReadSchema: struct<frame:bigint,match_id:string,track_id:bigint,trackable_object:bigint,x:double,y:double" in plan


def test_trajectory_windows_are_cut_into_chunks(spark, data_root):
    import re
    plan = _plan(jobs.peak_intensity(spark, f"{data_root}/sf0.001"))
    specs = re.findall(r"(lag|sum)\((\w+)#\d+L?, [^)]*\)? ?windowspecdefinition\(([^)]*?)(?:ASC|DESC)", plan)
    row_specs = [spec for fn, arg, spec in specs if arg in ("frame", "x", "y", "n_steps", "step")]
    assert row_specs, "no row-level window found"
    assert all("chunk" in spec for spec in row_specs), row_specs
    # The only window over a whole trajectory runs over one row per chunk.
    assert "lag(last" in plan


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_observations_are_scanned_once(spark, data_root, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        df = jobs.peak_intensity(spark, f"{data_root}/sf0.001")
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
