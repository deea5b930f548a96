"""Merkle proofs against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitchtrace.llm import merkle


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the siblings (left, right) from the bottom up."""
    steps, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(own):
            sibling = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
            steps[leaf].append((sibling, "") if i % 2 else ("", sibling))
            own[leaf] = i // 2
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def _expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for group, key, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, _hash(r[2]))):
        groups.setdefault(group, []).append(_hash(text))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree(groups[g]) for g in names]
    root, above = _tree([top for top, _ in trees])
    return sorted((leaf, top, root, tuple(own + more)) for g, (top, steps), more in zip(names, trees, above)
                  for leaf, own in zip(groups[g], steps))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 600, None: 3, "Ü": 1, "a": 2, "b": 257, "": 5}, {"x": 256, "y": 255}])
def test_proofs(spark, sizes):
    """Groups of one row, of whole and broken blocks, and a null and an empty group."""
    rows = [(g, i, f"text {g} {i}") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "p") for r in rows], "grp string, at long, node string, proof string").repartition(4)
    found = merkle.manifest(table, merkle.sha256(F.col("node")), "grp", "at")
    assert found.columns == ["grp", "at", "node", "leaf", "subroot", "root", "proof"]
    folded = found.withColumns({"folded": merkle.folded(F.col("leaf"), F.col("proof")), "digest": merkle.proof_digest(F.col("proof"))}).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in folded) == _expected(rows)
    assert all(r.folded == r.root for r in folded)
    assert all(r.digest == _hash("".join(map("".join, r.proof))) for r in folded)


def test_repeated_rows_and_null_keys_are_leaves_of_their_own(spark):
    rows = [("g", None, "a"), ("g", None, "a"), ("g", 1, "b"), (None, 1, "b"), (None, 1, "c")]
    table = spark.createDataFrame(rows, "grp string, at long, text string")
    found = merkle.manifest(table, merkle.sha256(F.col("text")), "grp", "at").collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == _expected(rows)
    assert merkle.manifest(table.limit(0), merkle.sha256(F.col("text")), "grp", "at").count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.createDataFrame([(i, f"row {i}") for i in range(9)], "id long, text string").withColumn("kind", F.lit("k"))
    known = merkle.manifest(table, merkle.record_digest(F.col("id"), F.col("text")), "kind", "id")
    changed = merkle.record_digest(F.col("id"), F.concat("text", F.lit("!")))
    assert known.filter(merkle.folded(changed, F.col("proof")) == F.col("root")).count() == 0


def test_record_digest_tells_fields_apart(spark):
    rows = [("ab", "c", "1:-2:ab1:c"), ("a", "bc", "1:-1:a2:bc"), (None, "é", "1:--2:é"), ("", "-", "1:-0:1:-")]
    table = spark.createDataFrame(rows, "a string, b string, whole string")
    for r in table.withColumn("found", merkle.record_digest(F.lit("-"), F.col("a"), F.col("b"))).collect():
        assert r.found == _hash(r.whole)
