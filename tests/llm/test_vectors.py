"""Near-duplicate embeddings against all pairs, with copies, broken vectors and a chain of close ones."""

from __future__ import annotations

import numpy as np

from pitchtrace.llm import vectors

LEAST = 0.95
SCHEMA = "vec_id long, embedding array<float>, n_links string, row string"


def _made_up(size: int, groups: tuple[int, ...], noise: float) -> list[list[float]]:
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((len(groups), size))
    return [(c + noise * draw.standard_normal(size)).astype(np.float32).tolist() for c, n in zip(centres, groups) for _ in range(n)]


def _expected(rows: list[tuple]) -> dict[int, tuple[int, int, bool]]:
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = {i: [j for j, w in unit.items() if j != i and len(v) == len(w) and v @ w >= LEAST] for i, v in unit.items()}
    group: dict[int, int] = {}
    for i in sorted(i for i, _ in rows):
        todo = [i] if i not in group else []
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += near.get(j, [])
    return {i: (len(near.get(i, [])), group[i], group[i] == i) for i, _ in rows}


def _found(spark, rows: list[tuple], **options) -> dict[int, tuple[int, int, bool]]:
    table = spark.createDataFrame([(i, v, "x", "r") for i, v in rows], SCHEMA).repartition(3)
    found = vectors.near_duplicates(table, "vec_id", "embedding", LEAST, **options)
    assert found.columns == ["vec_id", "row", "n_links", "component_id", "kept"]
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}


def test_groups_and_links(spark):
    some = _made_up(16, (1,) * 200 + (2,) * 20 + (40, 300), noise=0.12)
    copies = [some[0]] * 50
    angles = np.arange(0, 3, 0.2)
    chain = [[float(np.cos(a)), float(np.sin(a))] for a in angles]  # neighbours are linked, the ends are opposite
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1e-30] * 16, [3e38] * 16]
    rows = [(1000 - i, v) for i, v in enumerate([*some, *copies, *chain, *odd])]
    assert _found(spark, rows) == _expected(rows)


def test_small_windows_and_tiles_still_connect_and_count_all(spark):
    rows = list(enumerate(_made_up(16, (400, 30, 1, 1), noise=0.17)))
    assert _found(spark, rows, window=8) == _expected(rows)
    units = spark.createDataFrame([(i, 0, len(rows), v) for i, v in rows], "id long, component long, size long, vector array<float>")
    counts = {r.id: r.n_links for r in vectors.link_counts(units, LEAST, tile_rows=50).collect()}
    assert counts == {i: n for i, (n, _, _) in _expected(rows).items()}


def test_repeated_ids_null_ids_and_no_rows(spark):
    one, other = _made_up(16, (1, 1), noise=0.0)
    table = spark.createDataFrame([(1, one), (1, one), (2, one), (3, other), (None, one)], "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in vectors.near_duplicates(table.filter("vec_id is not null"), "vec_id", "embedding", LEAST).collect())
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert [tuple(r) for r in vectors.near_duplicates(table, "vec_id", "embedding", LEAST).filter("vec_id is null").collect()] == [(None, 0, None, None)]
    assert vectors.near_duplicates(table.limit(0), "vec_id", "embedding", LEAST).count() == 0


def test_recall_at_the_least_cosine(spark):
    """Pairs just above the threshold among 5000 vectors, with windows much smaller than the table."""
    draw = np.random.default_rng(4)
    base = draw.standard_normal((2500, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = draw.standard_normal((2500, 32))
    aside -= (aside * base).sum(axis=1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, 0.955 * base + (1 - 0.955**2) ** 0.5 * aside]))]
    found = _found(spark, rows, window=64)
    assert np.mean([found[i + 2500][1] == i for i in range(2500)]) >= 0.9
