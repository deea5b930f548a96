"""Hand-built cases for the passing network, the pitch squares and the repaired observations."""

from __future__ import annotations

import pytest

from pitchtrace import schemas
from pitchtrace.operators.passing import passing_network
from pitchtrace.operators.quality import clean_observations
from pitchtrace.operators.teams import player_heatmap
from tests.conftest import csv_frame, frames, observations

POSSESSION = """
match_id,frame,period,possession_group,possession_trackable_object
1,1,1,home team,7
1,1,1,home team,7
1,2,1,home team,7
1,3,1,home team,
1,9,1,home team,8
1,10,1,home team,7
1,11,1,away team,20
1,12,1,away team,
1,12,1,home team,
1,13,1,away team,21
1,14,1,away team,22
1,15,2,away team,21
1,16,,away team,22
1,17,2,away team,21
1,18,2,away team,22
2,1,1,home team,7
"""


@pytest.mark.parametrize("chunk", [1, 3, 12_000])
def test_passes_need_one_team_and_period_all_the_way(spark, chunk):
    got = passing_network(frames(spark, POSSESSION), chunk)
    assert sorted(map(tuple, got.collect())) == [
        ("1", "away team", 21, 22, 2), ("1", "home team", 7, 8, 1), ("1", "home team", 8, 7, 1)]


def test_squares_are_aligned_to_the_centre_spot(spark):
    rows = observations(spark, """
match_id,frame,trackable_object,x,y,z
1,1,7,0,-0.1,
1,1,7,0,-0.1,
1,2,7,4.99,-5,
1,3,7,5,-5,
1,4,7,,0,
1,5,7,0,0,1
1,6,,0,0,
""")
    assert sorted(map(tuple, player_heatmap(rows).collect())) == [("1", 7, 0, -1, 0.2), ("1", 7, 1, -1, 0.1)]


def test_unknown_players_are_named_and_clashes_resolved(spark):
    rows = csv_frame(spark, """
match_id,frame,track_id,trackable_object,x,y,z
1,1,1,7,0,0,
1,1,1,7,0,0,
1,2,1,,1,0,
1,2,2,7,9,9,
1,3,3,,2,2,
1,3,3,,2,3,
1,4,4,8,1,1,
1,5,4,9,1,1,
1,6,4,,1,1,
""", schemas.TRACKABLE_OBJECT)
    got = clean_observations(rows)
    assert got.columns == rows.columns
    found = {tuple(r) for r in got.select("frame", "track_id", "trackable_object", "x", "y").collect()}
    assert got.count() == len(found)
    assert found == {(1, 1, 7, 0.0, 0.0), (2, 1, 7, 1.0, 0.0), (3, 3, None, 2.0, 2.0), (3, 3, None, 2.0, 3.0),
                     (4, 4, 8, 1.0, 1.0), (5, 4, 9, 1.0, 1.0), (6, 4, None, 1.0, 1.0)}
