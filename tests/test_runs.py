"""Similar runs against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from pitchtrace import schemas
from pitchtrace.operators import runs
from pitchtrace.sources.tables import read_table
from tests.conftest import observations

DISTANCE = 1e-6


def _all_pairs(found: list) -> dict:
    """Distances of the five nearest runs of others, by run."""
    paths, players = np.array([r.path for r in found]), np.array([r.trackable_object for r in found])
    expected = {}
    for run, path in zip(found, paths):
        distance = np.sqrt(((paths - path) ** 2).sum(axis=1) / 6)[players != run.trackable_object]
        expected[run[:3]] = np.sort(distance)[:5]
    return expected


def _check(rows: DataFrame, all_runs: list):
    paths = {r[:3]: np.array(r.path) for r in all_runs}
    expected, seen = _all_pairs(all_runs), {}
    for r in rows.collect():
        run, near = r[:3], r[4:7]
        assert run[1] != near[1]
        assert r.distance == pytest.approx(np.sqrt(((paths[run] - paths[near]) ** 2).sum() / 6), abs=DISTANCE)
        seen.setdefault(run, {})[r["rank"]] = (r.distance, near)
    assert seen.keys() == {run for run, distances in expected.items() if len(distances)}
    for run, ranks in seen.items():
        assert sorted(ranks) == list(range(1, len(expected[run]) + 1))
        assert len({near for _, near in ranks.values()}) == len(ranks)
        assert [ranks[i][0] for i in sorted(ranks)] == pytest.approx(expected[run], abs=DISTANCE)


@pytest.mark.parametrize("tables, cell_runs", [("sf0.001", 10), ("odd", 50), ("odd", 2000)])
def test_neighbours_are_the_nearest(spark, data_root, tables, cell_runs):
    seen = read_table(spark, f"{data_root}/{tables}", "trackable_object")
    _check(runs.similar_runs(seen, cell_runs), runs.player_runs(seen).collect())


def test_many_equal_runs(spark):
    """Players who stand in one place for hours, and one who is elsewhere."""
    standing = [(f, "1", 1, player, 0.0, 0.0, None) for player in range(8) for f in range(0, 1000, 10)]
    seen = spark.createDataFrame(standing + [(f, "2", 1, 9, 3.0, 4.0, None) for f in range(0, 60, 10)], schemas.TRACKABLE_OBJECT)
    _check(runs.similar_runs(seen, 4), runs.player_runs(seen).collect())


def test_runs_need_all_moments(spark):
    seen = observations(spark, """match_id,frame,trackable_object,x,y,z
        1,-50,1,0,0,
        1,-40,1,1,0,
        1,-30,1,2,0,
        1,-20,1,3,0,
        1,-10,1,4,0,
        1,0,1,9,9,
        1,0,1,5,7,
        1,0,1,5,6,
        1,10,1,6,0,
        1,20,1,7,0,
        1,30,1,8,0,
        1,40,1,nan,0,
        1,50,1,8,0,
        1,5,1,8,0,""")
    assert [(r.start_frame, r.path) for r in runs.player_runs(seen).collect()] == [(-50, [0, 0, 1, 0, 2, 0, 3, 0, 4, 0, 5, 6])]
    assert runs.similar_runs(seen).count() == 0
    assert runs.similar_runs(seen.limit(0)).count() == 0
