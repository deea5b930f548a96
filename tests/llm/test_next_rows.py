"""Each row with the next one, against a sorted list."""

from __future__ import annotations

import random

import pytest

from pitchtrace.llm.common import with_next


def _pairs(spark, rows: list[tuple]) -> list[tuple]:
    found = with_next(spark.createDataFrame(rows, "id long, text string, range int"), "id", "text", "after")
    assert found.columns == ["id", "text", "range", "after"]
    return [(r.id, r.text, r.after) for r in found.collect()]


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_next_in_descending_order(spark, count):
    draw = random.Random(count)
    ids = draw.sample([*range(-500, 500), *range(1 << 62, (1 << 62) + 500), (1 << 63) - 1, -(1 << 63) + 1], count)
    ids.sort(reverse=True)
    expected = {(i, f"t{i}", f"t{after}") for i, after in zip(ids, ids[1:] + ids[:1])}
    draw.shuffle(ids)
    found = _pairs(spark, [(i, f"t{i}", 0) for i in ids])
    assert len(found) == count and set(found) == expected


def test_equal_and_missing_ids(spark):
    """All rows form one ring, whatever repeats; nulls come last."""
    found = _pairs(spark, [(1, "a", 0), (1, "b", 0), (1, "c", 0), (None, "x", 0), (None, "y", 0), (7, "top", 0)])
    after = {text: following for _, text, following in found}
    ring = ["top"]
    while after[ring[-1]] != "top":
        ring.append(after[ring[-1]])
    assert len(found) == len(ring) == 6 and set(ring[1:4]) == {"a", "b", "c"}


def test_repeated_rows_and_no_rows(spark):
    assert sorted(_pairs(spark, [(1, "a", 0)] * 3 + [(0, None, 0)]), key=str) == [(0, None, "a"), (1, "a", "a"), (1, "a", "a"), (1, "a", None)]
    assert _pairs(spark, []) == []
