"""Five-second runs of players, and the most similar runs of others.

A run is six positions, a second apart: a point of twelve coordinates. The pitch is divided into cells of such points, each
split at a median where a sample of the runs is widest. Every run is first compared with all runs of its own cell. The fifth
nearest of these bounds how far away a nearer one can be, and only cells within that reach are searched as well, so the
neighbours found are the true ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.operators.movement import FPS
from pitchtrace.operators.teams import player_positions
from pitchtrace.session import stage

SECONDS = 5
MOMENTS = SECONDS + 1
NEIGHBOURS = 5
RUN = ("match_id", "trackable_object", "start_frame")
SAMPLE_RUNS = 1 << 16
KNOWN_RUNS = 1 << 12
CELL_RUNS = 2000
MOST_SPLITS = 13
DISTANCES_AT_ONCE = 1 << 22
ASKED = "path array<double>, trackable_object long, cell int"
FOUND = (f"{ASKED}, near array<struct<distance: double, match_id: string, trackable_object: long, start_frame: long>>")


def player_runs(observations: DataFrame) -> DataFrame:
    """``match_id, trackable_object, start_frame, path``: every run with a position at all six moments.

    Runs start every five seconds. Of several positions of a player in one frame the lowest x, then y, counts.
    """
    length = SECONDS * FPS
    moment = (F.pmod("frame", F.lit(length)) / FPS).cast("int")
    start = F.col("frame") - moment * FPS
    own = F.struct(start.alias("start_frame"), moment.alias("moment"))
    ended = F.struct((start - length).alias("start_frame"), F.lit(SECONDS).alias("moment"))
    seen = (player_positions(observations).where(F.pmod("frame", F.lit(FPS)) == 0)
            .withColumn("at", F.explode(F.when(moment == 0, F.array(own, ended)).otherwise(F.array(own))))
            .select("match_id", "trackable_object", "at.*", F.struct("x", "y").alias("place")))
    places = [f"place_{i}" for i in range(MOMENTS)]
    return (seen.groupBy(*RUN).agg(*[F.min(F.when(F.col("moment") == i, F.col("place"))).alias(p) for i, p in enumerate(places)])
            .dropna(subset=places)
            .select(*RUN, F.array(*[F.col(p)[axis] for p in places for axis in ("x", "y")]).alias("path")))


def nearest(paths: np.ndarray, players: np.ndarray, others: np.ndarray, other_players: np.ndarray,
            count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Indices and distances of the ``count`` nearest ``others`` of different players, infinite where there are fewer."""
    index, distance = np.zeros((len(paths), count), int), np.full((len(paths), count), np.inf)
    if not len(others):
        return index, distance
    centre = others.mean(axis=0)
    moved = others - centre
    squares = (moved * moved).sum(axis=1)
    kept = min(count + 3, len(others))  # a few more, as differences of squares are rounded
    rows = max(DISTANCES_AT_ONCE // len(others), 1)
    for first in range(0, len(paths), rows):
        some = paths[first:first + rows]
        rough = squares - 2 * (some - centre) @ moved.T
        rough[players[first:first + rows, None] == other_players] = np.inf
        best = np.argpartition(rough, kept - 1, axis=1)[:, :kept]
        exact = np.sqrt(((some[:, None] - others[best]) ** 2).sum(axis=2) / MOMENTS)
        exact[np.isinf(np.take_along_axis(rough, best, axis=1))] = np.inf
        order = np.argsort(exact, axis=1)[:, :count]
        index[first:first + rows, :kept] = np.take_along_axis(best, order, axis=1)
        distance[first:first + rows, :kept] = np.take_along_axis(exact, order, axis=1)
    return index, distance


class Cells:
    """A division of all paths into ``2 ** splits`` cells, fitted to a sample of them."""

    def __init__(self, sample: np.ndarray, splits: int):
        self.turn = np.linalg.eigh(np.cov(sample.T))[1] if splits else np.eye(2 * MOMENTS)
        self.levels = []
        self.low, self.high = (np.full((1, 2 * MOMENTS), side * np.inf) for side in (-1, 1))
        members = [sample @ self.turn]
        for _ in range(splits):
            axes = np.array([m.var(axis=0).argmax() for m in members])
            cuts = np.array([np.median(m[:, a]) for m, a in zip(members, axes)])
            self.levels.append((axes, cuts))
            members = [part for m, a, c in zip(members, axes, cuts) for part in (m[m[:, a] <= c], m[m[:, a] > c])]
            members = [m if len(m) else np.zeros((1, 2 * MOMENTS)) for m in members]
            self.low, self.high = self.low.repeat(2, axis=0), self.high.repeat(2, axis=0)
            at = np.arange(len(axes)) * 2
            self.high[at, axes], self.low[at + 1, axes] = cuts, cuts

    def of(self, paths: np.ndarray) -> np.ndarray:
        """The cell of each path."""
        turned, cell = paths @ self.turn, np.zeros(len(paths), int)
        for axes, cuts in self.levels:
            cell = 2 * cell + (turned[np.arange(len(paths)), axes[cell]] > cuts[cell])
        return cell

    def gaps(self, paths: np.ndarray) -> np.ndarray:
        """For each path and cell, a distance that no run in the cell can be nearer than."""
        squares = np.zeros((len(paths), len(self.low)))
        for value, low, high in zip((paths @ self.turn).T, self.low.T, self.high.T):
            squares += np.maximum(np.maximum(low - value[:, None], value[:, None] - high), 0) ** 2
        return np.sqrt(squares / MOMENTS)


def _paths(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = rows.column("path")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * MOMENTS)


def _players(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows.column("trackable_object").to_numpy()


def _search_cell(runs: pa.Table, asked: pa.Table) -> pa.Table:
    index, distance = nearest(_paths(asked), _players(asked), _paths(runs), _players(runs))
    found = np.isfinite(distance)
    ends = np.concatenate(([0], found.sum(axis=1).cumsum())).astype(np.int32)
    near = runs.select(RUN).take(pa.array(index[found])).combine_chunks()
    rows = pa.StructArray.from_arrays([pa.array(distance[found]), *(near.column(c).combine_chunks() for c in RUN)], names=["distance", *RUN])
    return asked.select(["path", "trackable_object", "cell"]).append_column("near", pa.ListArray.from_arrays(pa.array(ends), rows))


def _search(runs: DataFrame, asked: DataFrame) -> DataFrame:
    return runs.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(_search_cell, FOUND)


def similar_runs(observations: DataFrame, cell_runs: int = CELL_RUNS) -> DataFrame:
    """The five most similar runs of other players, in any match, for every run; fewer if there are no more.

    The distance of two runs is the root of their mean squared distance over the six moments. ``rank`` counts from the nearest,
    ties in any order. The cells are fitted to about 65,000 runs and number 8192 at most, beyond which they grow. Runs along
    exactly the same path are searched once for each player, and few of them can be needed as neighbours, so a position
    repeated any number of times doesn't fill a cell.
    """
    runs = stage(player_runs(observations))
    total = runs.count()
    sample = runs.sample(min(SAMPLE_RUNS / max(total, 1), 1.0), seed=1).select("path", "trackable_object").toArrow()
    splits = ceil(log2(max(min(total / cell_runs, len(sample) / 8), 1)))
    cells = Cells(_paths(sample), min(splits, MOST_SPLITS))
    known, known_players = _paths(sample)[:KNOWN_RUNS], _players(sample)[:KNOWN_RUNS]

    @F.pandas_udf("int")
    def cell_of(paths):
        return paths.iloc[:0].astype(int) if paths.empty else paths.__class__(cells.of(np.stack(paths.to_numpy())))

    def asked_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(DISTANCES_AT_ONCE // len(cells.low), 1)
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                some = batch.slice(first, rows)
                paths, players, reach = _paths(some), _players(some), some.column("reach").to_numpy().copy()
                short = np.isinf(reach)  # too few others in the run's own cell: the sample's runs give a bound
                reach[short] = nearest(paths[short], players[short], known, known_players)[1][:, -1]
                within = cells.gaps(paths) <= reach[:, None] + 1e-6
                within[np.arange(len(paths)), some.column("cell").to_numpy()] = False
                row, cell = np.nonzero(within)
                yield pa.RecordBatch.from_arrays([some.column("path").take(pa.array(row)), pa.array(players[row]), pa.array(cell.astype(np.int32))],
                                                 names=["path", "trackable_object", "cell"])

    alike = Window.partitionBy("path", "trackable_object").orderBy("match_id", "start_frame")
    some_alike = (runs.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= NEIGHBOURS)
                  .withColumn("cell", cell_of("path")))
    some_alike = stage(some_alike)
    player = F.dense_rank().over(Window.partitionBy("path").orderBy("trackable_object"))
    searched = stage(some_alike.withColumn("player", player).where(F.col("player") <= NEIGHBOURS + 1).select(*RUN, "path", "cell"))
    asked = some_alike.where(F.col("place") == 1).select("path", "trackable_object", "cell")
    own = stage(_search(searched, asked))
    reach = F.coalesce(F.try_element_at("near", F.lit(NEIGHBOURS))["distance"], F.lit(float("inf")))
    elsewhere = own.select("path", "trackable_object", "cell", reach.alias("reach")).mapInArrow(asked_elsewhere, ASKED)
    nearest_first = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, NEIGHBOURS)
    found = stage(own.union(_search(searched, elsewhere)).groupBy("path", "trackable_object").agg(nearest_first.alias("near")))
    return (runs.join(found, ["path", "trackable_object"]).select(*RUN, F.posexplode("near").alias("place", "near"))
            .select(*RUN, (F.col("place") + 1).alias("rank"), *[F.col("near")[c].alias(f"near_{c}") for c in RUN], F.col("near.distance")))
