"""Broken tracks against every possible set of links."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pitchtrace.operators import tracks
from tests.conftest import observations


def _best(links: dict[int, list[tuple[int, int]]]) -> tuple[int, int]:
    """Number and cost of the best links, by trying all sets of them."""
    pairs = [(e, s, c) for e, starts in links.items() for s, c in starts]
    for n in range(len(links), 0, -1):
        costs = [sum(c for _, _, c in some) for some in combinations(pairs, n)
                 if len({e for e, _, _ in some}) == len({s for _, s, _ in some}) == n]
        if costs:
            return n, min(costs)
    return 0, 0


@pytest.mark.parametrize("seed", range(60))
def test_matching_is_the_largest_and_cheapest(seed):
    pick = random.Random(seed)
    links = {e: [(s, pick.randrange(20)) for s in pick.sample(range(5), pick.randrange(1, 4))] for e in range(pick.randrange(1, 6))}
    parts = [tracks.cheapest_matching(part) for part in tracks._components(links)]
    found = {start: pair for part in parts for start, pair in part.items()}
    assert len({e for e, _ in found.values()}) == len(found)
    assert all((s, c) in links[e] for s, (e, c) in found.items())
    assert (len(found), sum(c for _, c in found.values())) == _best(links)


def test_chains(spark):
    """A chain of three, a start claimed by two ends, limits of time and distance, a ball, unusable positions and a second match."""
    seen = observations(spark, """match_id,frame,track_id,x,y,z
        a,1,1,0,0,
        a,5,1,2,0,
        a,5,1,1,0,
        a,7,2,3,0,
        a,7,2,3,1,
        a,9,2,4,0,
        a,19,3,14,0,
        a,100,4,0,0,
        a,100,5,3,0,
        a,104,6,1,0,
        a,105,7,-4,0,
        a,200,8,0,0,
        a,211,9,0,0,
        a,300,10,0,0,
        a,302,11,2.1,0,
        a,400,12,0,0,
        a,401,13,0,0,1
        a,402,13,0,0,
        a,500,14,,0,
        b,8,1,3,0,""")
    found = {(r.match_id, r.track_id): (r.joined_id, r.link_distance) for r in tracks.join_broken_tracks(seen).collect()}
    alone = {("a", t): (t, None) for t in (1, 4, 5, 8, 9, 10, 11, 12)} | {("b", 1): (1, None)}
    assert found == alone | {("a", 2): (1, 2.0), ("a", 3): (1, 10.0), ("a", 6): (5, 2.0), ("a", 7): (4, 4.0)}
