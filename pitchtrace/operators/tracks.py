"""Rejoining tracks that broke while a player was briefly lost.

A track that ends may go on as another that starts up to a second later and no farther away than a player can run. Which
starts belong to which ends is decided for all of them together: as many as possible, with the least summed distance.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import MICROS
from pitchtrace.operators.teams import finite

MOST_FRAMES = 10
METRES_PER_FRAME = 1
ENDS = "start_frame", "start_x", "start_y", "end_frame", "end_x", "end_y"


def track_ends(observations: DataFrame) -> DataFrame:
    """One row per track of a match, the ball's left out: where and when it starts and ends.

    Of several positions in a track's first or last frame the one with the lowest x, then y, counts.
    """
    seen = finite(F.col("x")) & finite(F.col("y"))
    first = F.min(F.when(seen, F.struct("frame", "x", "y")))
    last = F.max(F.when(seen, F.struct("frame", (-F.col("x")).alias("x"), (-F.col("y")).alias("y"))))
    tracks = (observations.groupBy("match_id", "track_id")
              .agg(first.alias("first"), last.alias("last"), F.max(F.col("z").isNotNull()).alias("is_ball"))
              .where(~F.col("is_ball") & F.col("first").isNotNull()))
    values = [F.col("first.frame"), F.col("first.x"), F.col("first.y"), F.col("last.frame"), -F.col("last.x"), -F.col("last.y")]
    return tracks.select("match_id", "track_id", *(v.alias(n) for v, n in zip(values, ENDS)))


def cheapest_matching(links: dict[int, list[tuple[int, int]]]) -> dict[int, tuple[int, int]]:
    """The most pairs of ``links`` (end: starts with their costs) that share no member, at the least cost: start: (end, cost).

    Each round adds one pair along the cheapest chain of changes from an unpaired end to an unpaired start.
    """
    paired: dict[int, tuple[int, int]] = {}
    free = set(links)
    while free:
        cost, came, todo = dict.fromkeys(free, 0), {}, deque(free)
        reached: dict[int, int] = {}
        while todo:
            end = todo.popleft()
            for start, price in links[end]:
                total = cost[end] + price
                if start not in reached or total < reached[start]:
                    reached[start], came[start] = total, (end, price)
                    if start in paired:
                        other, refund = paired[start]
                        if other not in cost or total - refund < cost[other]:
                            cost[other] = total - refund
                            todo.append(other)
        open_starts = [s for s in reached if s not in paired]
        if not open_starts:
            break
        start, previous = min(open_starts, key=reached.__getitem__), {e: s for s, (e, _) in paired.items()}
        while start is not None:
            end, price = came[start]
            paired[start] = end, price
            start = previous.get(end)
        free.discard(end)
    return paired


def _components(links: dict[int, list[tuple[int, int]]]) -> list[dict[int, list[tuple[int, int]]]]:
    """``links`` in parts that share no start."""
    ends_of, seen, parts = defaultdict(list), set(), []
    for end, starts in links.items():
        for start, _ in starts:
            ends_of[start].append(end)
    for first in links:
        todo, part = [first], {}
        while todo:
            end = todo.pop()
            if end not in seen:
                seen.add(end)
                part[end] = links[end]
                todo.extend(e for start, _ in links[end] for e in ends_of[start])
        if part:
            parts.append(part)
    return parts


def _join_match(tracks: pd.DataFrame) -> pd.DataFrame:
    """Links and chains of one match, from a row per track."""
    tracks = tracks.sort_values(["start_frame", "track_id"], ignore_index=True)
    start_frame, start_x, start_y, end_frame, end_x, end_y = (tracks[c].to_numpy() for c in ENDS)
    links = {}
    for end, (lo, hi) in enumerate(zip(np.searchsorted(start_frame, end_frame, "right"), np.searchsorted(start_frame, end_frame + MOST_FRAMES, "right"))):
        away = np.floor(np.hypot(start_x[lo:hi] - end_x[end], start_y[lo:hi] - end_y[end]) * MICROS + 0.5)
        near = np.flatnonzero(away <= (start_frame[lo:hi] - end_frame[end]) * METRES_PER_FRAME * MICROS)
        if len(near):
            links[end] = list(zip((near + lo).tolist(), away[near].astype(int).tolist()))
    chain, distance = np.arange(len(tracks)), np.full(len(tracks), np.nan)
    linked = {start: pair for part in _components(links) for start, pair in cheapest_matching(part).items()}
    for start in sorted(linked):  # a track's predecessor starts before it
        end, cost = linked[start]
        chain[start], distance[start] = chain[end], cost / MICROS
    return pd.DataFrame({"match_id": tracks["match_id"], "track_id": tracks["track_id"], "joined_id": tracks["track_id"].to_numpy()[chain],
                         "link_distance": pd.Series(distance).astype(object).where(~np.isnan(distance), None)})


def join_broken_tracks(observations: DataFrame) -> DataFrame:
    """Per match and track: the id of the first track of its chain, and how far the player went unseen before it.

    Observations are reduced to a row per track before they are brought together, so a task holds the few thousand tracks
    of a match, not its observations. Positions alone decide; who the tracker took a track for doesn't matter.
    """
    return track_ends(observations).groupBy("match_id").applyInPandas(
        _join_match, "match_id string, track_id long, joined_id long, link_distance double")
