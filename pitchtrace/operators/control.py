"""Pitch control: the part of the pitch that is nearer to a team's players than to any other's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.teams import memberships, player_positions

LENGTH, WIDTH = 105.0, 68.0  # metres, centred at 0
LINES = 128
FRAMES_AT_ONCE = 512
AREAS = "match_id string, frame long, team_id long, area double"


def nearest_areas(x: np.ndarray, y: np.ndarray, lines: int = LINES) -> np.ndarray:
    """Area of the pitch nearest to each position of each frame (rows; NaN fills them up). Equal positions share theirs.

    The points of a lengthwise line that are nearest to a position are one stretch, bounded by the bisectors between it and
    the others. Stretches are exact, and evenly spaced lines sum them up.
    """
    across = (np.arange(lines) + 0.5) * WIDTH / lines - WIDTH / 2
    start, end = (np.full((*x.shape, lines), side * LENGTH / 2) for side in (-1, 1))
    squares, equal = x * x + y * y, np.zeros(x.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        for j in range(x.shape[1]):
            ahead = (x[:, j, None] - x)[:, :, None]
            offset = (squares[:, j, None] - squares)[:, :, None] - 2 * across * (y[:, j, None] - y)[:, :, None]
            bisector = offset / (2 * ahead)  # infinite if both are level: the nearer has the whole line
            np.fmin(end, bisector, out=end, where=ahead >= 0)
            np.fmax(start, bisector, out=start, where=ahead < 0)
            equal += (x[:, j, None] == x) & (y[:, j, None] == y)
        return np.clip(end - start, 0, None).sum(axis=2) * WIDTH / lines / equal


def _team_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, FRAMES_AT_ONCE):
            some = batch.slice(first, FRAMES_AT_ONCE)
            sizes = some.column(2).value_lengths().to_numpy()
            seen = some.column(2).flatten()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes)
            x, y = np.full((2, len(sizes), sizes.max()), np.nan)
            x[row, place], y[row, place] = seen.field(0).to_numpy(), seen.field(1).to_numpy()
            teams, team = np.unique(seen.field(2).to_numpy(), return_inverse=True)
            key, at = np.unique(row * len(teams) + team, return_inverse=True)
            areas = np.bincount(at, nearest_areas(x, y)[row, place])
            frames = pa.array(key // len(teams))
            yield pa.RecordBatch.from_arrays([some.column(0).take(frames), some.column(1).take(frames), pa.array(teams[key % len(teams)]),
                                              pa.array(areas)], names=["match_id", "frame", "team_id", "area"])


def pitch_control(observations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per match, frame and team with a player in view: the square metres nearer to its players than to any others.

    A player listed for two teams counts in both, which then share what is nearest to that player. Repeated rows change
    nothing. The positions of a frame are brought together once, and a task computes many frames at a time.
    """
    positions = player_positions(observations).join(memberships(parsed), ["match_id", "trackable_object"])
    frames = positions.groupBy("match_id", "frame").agg(F.collect_set(F.struct("x", "y", "team_id")).alias("seen"))
    return frames.mapInArrow(_team_areas, AREAS)
