"""Chunked trajectory sums equal a brute-force model for any chunking; results survive reshuffling."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchtrace import schemas
from pitchtrace.operators import movement

ROW = st.tuples(
    st.integers(0, 40),                                   # frame
    st.sampled_from(["1", "2"]),                          # match_id
    st.sampled_from([1, 2]),                              # track_id
    st.sampled_from([1, 2, None]),                        # trackable_object
    st.one_of(st.none(), st.integers(-5, 5).map(float)),  # x
    st.integers(-5, 5).map(float),                        # y
)


def _key(value):
    return (value is not None, value if value is not None else 0)


def brute_force(rows, span):
    """Window sum per distinct (match_id, trackable_object, frame) straight from the definition."""
    trajectories = {}
    for frame, match, track, obj, x, y in rows:
        trajectories.setdefault((match, obj), []).append((frame, track, x, y))
    sums = {}
    for (match, obj), items in trajectories.items():
        items.sort(key=lambda r: tuple(_key(v) for v in r))
        steps = []
        for i, (frame, _, x, y) in enumerate(items):
            prev = items[i - 1] if i else None
            ok = prev is not None and None not in (x, y, prev[2], prev[3])
            steps.append((frame, math.sqrt((x - prev[2]) ** 2 + (y - prev[3]) ** 2) if ok else None))
        for frame, _ in steps:
            inside = [s for f, s in steps if frame <= f <= frame + span and s is not None]
            sums[(match, obj, frame)] = sum(inside) if inside else None
    return sums


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=40), span=st.integers(1, 6), extra=st.integers(0, 7))
def test_chunked_window_sums_match_brute_force(spark, rows, span, extra):
    players = spark.createDataFrame([r + (None,) for r in rows], schemas.TRACKABLE_OBJECT)
    got = {(r["match_id"], r["trackable_object"], r["frame"]): r["window_sum"]
           for r in movement.window_sums(players, span=span, chunk=span + extra).collect()}
    want = brute_force(rows, span)
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] is not None and math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key


def test_results_survive_repartitioning(spark, data_root):
    from pitchtrace.sources.tables import read_table
    obs = read_table(spark, f"{data_root}/sf0.01", "trackable_object")
    shuffled = obs.repartition(13).orderBy("y")
    a = sorted((tuple(r) for r in movement.peak_intensity(obs).collect()), key=repr)
    b = sorted((tuple(r) for r in movement.peak_intensity(shuffled).collect()), key=repr)
    assert [r[:2] for r in a] == [r[:2] for r in b]
    assert all(math.isclose(x[2], y[2], rel_tol=1e-9) for x, y in zip(a, b))


FRAME_ROW = st.tuples(st.integers(0, 30), st.sampled_from(["1", "2"]),
                      st.sampled_from(["home team", "away team", None]))


def spells_by_definition(rows):
    by_match = {}
    for frame, match, group in rows:
        by_match.setdefault(match, []).append((frame, group))
    out = []
    for match, items in by_match.items():
        items.sort(key=lambda r: (r[0], r[1] is not None, r[1] or ""))
        run = []
        for item in items + [None]:
            if run and (item is None or item[1] != run[-1][1]):
                if run[0][1] is not None:
                    out.append((match, run[0][1], run[0][0], run[-1][0], len(run)))
                run = []
            if item is not None:
                run.append(item)
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(FRAME_ROW, min_size=1, max_size=40), chunk=st.integers(1, 9))
def test_chunked_possession_spells_match_definition(spark, rows, chunk):
    from pitchtrace.operators.possession import possession_spells
    frames = spark.createDataFrame(
        [(f, m, None, None, g, None) + (None,) * 8 for f, m, g in rows], schemas.TIMEFRAME)
    got = sorted(((r["match_id"], r["possession_group"], r["first_frame"], r["last_frame"], r["n_records"])
                  for r in possession_spells(frames, chunk=chunk).collect()), key=repr)
    assert got == spells_by_definition(rows)


def test_default_chunks_across_a_long_gap(spark):
    # One player seen every 100 frames, unseen for 24 000 frames (two empty chunks), with a repeated row.
    frames_seen = [f for f in range(0, 45_000, 100) if not 13_000 <= f < 37_000]
    rows = [(f, "9", 1, 7, float(f % 700) / 10, float(f % 300) / 10) for f in frames_seen]
    rows.append(rows[5])
    players = spark.createDataFrame([r + (None,) for r in rows], schemas.TRACKABLE_OBJECT)
    got = {(r["match_id"], r["trackable_object"], r["frame"]): r["window_sum"]
           for r in movement.window_sums(players).collect()}
    want = brute_force(rows, movement.WINDOW_FRAMES)
    assert set(got) == set(want)
    for key, value in want.items():
        assert (got[key] is None) == (value is None), key
        if value is not None:
            assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key
    steps = {r["frame"]: r["step"] for r in movement.steps(players).collect()}
    assert steps[37_000] is not None  # the step across the gap comes from the last row before it
