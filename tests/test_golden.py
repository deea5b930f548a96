"""Hand-built cases for the intensity and spread reports, with the edge cases spelled out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchtrace import schemas
from pitchtrace.operators import intensity, movement, spread
from tests.conftest import frames, observations

INTENSITY_OBS = """
match_id,frame,trackable_object,x,y,z
1,100,11,0,0,
1,105,11,3,4,
1,3105,11,9,12,
1,3106,11,9,13,
1,100,12,0,0,
1,105,12,6,8,
1,100,13,5,5,
1,100,14,0,0,
1,105,14,,0,
1,3105,14,3,4,
1,100,55,0,0,0.5
1,105,55,30,40,0.5
2,100,11,1,1,
2,105,11,1,1,
"""

INTENSITY_FRAMES = """
match_id,frame,timestamp
1,100,00:00:10.00
1,105,00:00:10.50
1,3105,00:05:10.50
1,3106,00:05:10.60
"""


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_most_intense_keeps_ties_and_inclusive_end(spark):
    obs = observations(spark, INTENSITY_OBS)
    result = intensity.most_intense_5_minutes(obs, frames(spark, INTENSITY_FRAMES))
    assert result.columns == ["match_id", "trackable_object", "frame", "timestamp", "max_distance",
                              "final_frame", "final_timestamp"]
    assert [tuple(r) for r in result.collect()] == [
        ("1", 11, 105, "00:00:10.00", 15.0, 3105, "00:05:10.00"),
        ("1", 12, 100, "00:00:10.00", 10.0, 3100, "00:05:10.00"),
        ("1", 12, 105, "00:00:10.00", 10.0, 3105, "00:05:10.00"),
        ("2", 11, 100, None, 0.0, 3100, None),
        ("2", 11, 105, None, 0.0, 3105, None),
    ]


def test_rolling_sums_and_steps(spark):
    obs = observations(spark, INTENSITY_OBS)
    steps = _rows(movement.step_distance(obs).where("match_id = '1' and trackable_object = 11"),
                  "frame", "distance")
    assert steps == [(100, None), (105, 5.0), (3105, 10.0), (3106, 1.0)]
    sums = _rows(movement.rolling_distance(obs).where("match_id = '1' and trackable_object = 11"),
                 "frame", "sum_distance")
    assert sums == [(100, 5.0), (105, 15.0), (3105, 11.0), (3106, 1.0)]
    peaks = _rows(movement.peak_intensity(obs), "match_id", "trackable_object", "max_distance")
    assert peaks == [("1", 11, 15.0), ("1", 12, 10.0), ("2", 11, 0.0)]


def test_exact_copies_count_as_zero_steps(spark):
    # A single observation delivered twice: the copy's step is 0, so the window sum is 0, not null.
    obs = observations(spark, """
match_id,frame,trackable_object,x,y
7,10,3,1,1
7,10,3,1,1
7,20,4,1,
7,20,4,1,
""")
    assert _rows(movement.step_distance(obs), "trackable_object", "distance") == sorted(
        [(3, None), (3, 0.0), (4, None), (4, None)], key=repr)
    assert _rows(movement.peak_intensity(obs), "trackable_object", "max_distance") == [(3, 0.0)]
    rolled = movement.rolling_distance(obs)
    assert rolled.count() == 4
    best = intensity.most_intense_5_minutes(obs, frames(spark, "match_id,frame,timestamp\n7,10,00:00:01.00"))
    assert _rows(best, "trackable_object", "frame", "max_distance") == [(3, 10, 0.0)]


def test_distance_covered_leaves_out_unknown_ids(spark):
    obs = observations(spark, INTENSITY_OBS + "1,100,,0,0,\n1,200,,30,40,\n")
    result = _rows(movement.distance_covered(obs), "match_id", "trackable_object", "total_distance",
                   "n_observations", "first_frame", "last_frame")
    assert result == [
        ("1", 11, 16.0, 4, 100, 3106),
        ("1", 12, 10.0, 2, 100, 105),
        ("1", 13, 0.0, 1, 100, 100),
        ("1", 14, 0.0, 3, 100, 3105),
        ("2", 11, 0.0, 2, 100, 105),
    ]


SPREAD_OBS = """
match_id,frame,trackable_object,x,y,z
1,0,11,0,0,
1,5,11,0,0,
1,5,12,3,4,
1,5,55,3,0,0.5
1,1199,11,0,0,
1,1199,12,6,8,
1,1200,11,0,0,
1,1200,12,12,16,
2,10,11,0,0,
2,10,12,3,4,
2,1210,11,0,0,
2,1210,12,3,4,
3,10,11,0,0,
"""

SPREAD_FRAMES = """
match_id,frame,timestamp
1,0,00:00:00.00
1,5,00:00:00.50
1,1199,00:01:59.90
1,1200,00:02:00.00
"""


def test_highest_spread_counts_the_ball_and_breaks_ties_low(spark):
    obs = observations(spark, SPREAD_OBS)
    result = spread.highest_spread_2_minutes(obs, frames(spark, SPREAD_FRAMES))
    assert [tuple(r) for r in result.collect()] == [
        ("1", 0, 22.0, 5, 1199, "00:00:00.50", "00:02:00.50"),
        ("2", 0, 5.0, 10, 10, None, None),
    ]


def test_spread_buckets_and_ranks(spark):
    obs = observations(spark, SPREAD_OBS)
    buckets = _rows(spread.spread_by_window(obs), "match_id", "window_id", "total_distance",
                    "initial_frame", "final_frame")
    assert buckets == sorted([("1", 0, 22.0, 5, 1199), ("1", 1, 20.0, 1200, 1200),
                       ("2", 0, 5.0, 10, 10), ("2", 1, 5.0, 1210, 1210)], key=repr)
    ranks = _rows(spread.ranked_spread_windows(obs), "match_id", "window_id", "rank")
    assert ranks == [("1", 0, 1), ("1", 1, 2), ("2", 0, 1), ("2", 1, 2)]


def test_repeated_rows_repeat_pairs(spark):
    obs = observations(spark, """
match_id,frame,trackable_object,x,y
1,1,1,0,0
1,1,1,0,0
1,1,2,3,4
1,1,3,,1
1,1,,9,9
""")
    pairs = _rows(spread.pairwise_distances(obs), "object_a", "object_b", "distance")
    assert pairs == sorted([(1, 2, 5.0), (1, 2, 5.0), (1, 3, None), (1, 3, None), (2, 3, None)], key=repr)
    total = spread.spread_by_window(obs).collect()[0]
    assert total["total_distance"] == 10.0
    assert (total["initial_frame"], total["final_frame"]) == (1, 1)


def test_all_null_bucket_still_gives_a_row(spark):
    obs = observations(spark, """
match_id,frame,trackable_object,x,y
5,3,1,,0
5,3,2,1,1
""")
    rows = spread.highest_spread_2_minutes(obs, frames(spark, "match_id,frame,timestamp\n5,3,bad")).collect()
    assert [tuple(r) for r in rows] == [("5", 0, None, 3, 3, "bad", None)]


def test_k_objects_give_k_choose_2_pairs(spark):
    lines = ["match_id,frame,trackable_object,x,y"] + [f"1,1,{i},{i},0" for i in range(1, 24)]
    obs = observations(spark, "\n".join(lines))
    assert spread.pairwise_distances(obs).count() == 23 * 22 // 2


def test_translation_leaves_spread_unchanged(spark):
    obs = observations(spark, SPREAD_OBS)
    moved = obs.withColumn("x", F.col("x") + 17).withColumn("y", F.col("y") - 5)
    assert (_rows(spread.spread_by_window(obs), "match_id", "window_id", "total_distance")
            == _rows(spread.spread_by_window(moved), "match_id", "window_id", "total_distance"))


def test_coverage_keeps_matches_seen_in_one_table_only(spark):
    from pitchtrace.operators.quality import tracking_coverage
    obs = observations(spark, "match_id,frame,trackable_object,x,y\n1,3,1,0,0\n1,3,2,1,1\n1,5,1,0,0\n")
    frame_rows = frames(spark, "match_id,frame,timestamp\n2,0,\n2,0,\n2,1,00:00:00.00\n")
    rows = {r["match_id"]: tuple(r)[1:] for r in tracking_coverage(obs, frame_rows).collect()}
    assert rows == {"1": (0, 0, 2, 3, 1.5, None, None), "2": (3, 2, 0, 0, None, 0, 1)}


def test_nan_position_spoils_only_its_own_windows(spark):
    """A NaN coordinate makes the windows that hold one of its steps NaN, and no others."""
    xs = [0.0, 1.0, float("nan"), 4.0, 6.0, 9.0, 9.5]
    rows = [(frame * 10, "1", 7, 7, x, 0.0, None) for frame, x in enumerate(xs)]
    steps = [None] + [abs(b - a) for a, b in zip(xs, xs[1:])]
    found = movement.rolling_distance(spark.createDataFrame(rows, schemas.TRACKABLE_OBJECT), span=20)
    for row in found.collect():
        at = row["frame"] // 10
        want = sum(s for s in steps[at:at + 3] if s is not None)
        assert row["sum_distance"] == pytest.approx(want, nan_ok=True)
