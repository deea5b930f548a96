"""Pitch control against a count of grid points, and on frames whose areas are known."""

from __future__ import annotations

import numpy as np

from pitchtrace import schemas
from pitchtrace.operators import control
from pitchtrace.sources import documents as docs_source
from tests.conftest import observations


def test_areas_match_a_fine_grid():
    draw = np.random.default_rng(1)
    x, y = draw.uniform(-60, 60, (30, 9)).round(2), draw.uniform(-36, 36, (30, 9)).round(2)
    x[:, 7:] = np.nan
    x[3, 1], x[4, 1], y[5, 1] = x[3, 0], x[4, 0], y[5, 0]  # level players
    areas = control.nearest_areas(x, y)
    across, along = np.meshgrid(np.arange(-33.95, 34, 0.1), np.arange(-52.45, 52.5, 0.1))
    for frame in range(30):
        nearest = np.argmin([(along - a) ** 2 + (across - b) ** 2 for a, b in zip(x[frame, :7], y[frame, :7])], axis=0)
        counted = np.bincount(nearest.ravel(), minlength=7) * 0.01
        assert np.abs(areas[frame, :7] - counted).max() < 30


def test_teams_share_the_pitch(spark):
    players = ",".join(f'{{"id":{o},"team_id":{t},"trackable_object":{o}}}' for o, t in ((1, 10), (2, 20), (3, 10), (3, 20), (4, 30)))
    parsed = docs_source.parse_documents(spark.createDataFrame([("f", f'{{"id":7,"players":[{players}]}}')], schemas.MATCH_DOCUMENTS), docs_source.DOCUMENT)
    seen = observations(spark, """match_id,frame,trackable_object,x,y,z
        7,1,1,-10,0,
        7,1,2,10,0,
        7,1,2,10,0,
        7,2,1,0,0,
        7,3,3,5,5,
        7,4,1,2,2,
        7,4,4,2,2,
        7,5,1,-70,0,
        7,5,2,0,0,
        7,6,9,0,0,
        7,7,1,0,0,1
        8,1,1,0,0,""")
    found = {(r.match_id, r.frame, r.team_id): round(r.area) for r in control.pitch_control(seen, parsed).collect()}
    assert found == {("7", 1, 10): 3570, ("7", 1, 20): 3570, ("7", 2, 10): 7140, ("7", 3, 10): 3570, ("7", 3, 20): 3570, ("7", 4, 10): 3570,
                     ("7", 4, 30): 3570, ("7", 5, 10): 1190, ("7", 5, 20): 5950}
