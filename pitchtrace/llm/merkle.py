"""Merkle manifest of a dataset: one root hash for all rows, and for each row a proof that it belongs to the root.

Rows are leaves of a binary tree in each group, and the groups' roots are leaves of one more tree. A proof lists the
siblings on the way from a leaf to the root. Proofs come from pointer jumping: every node first holds its own siblings
and points to its parent; each self-join appends the segment of the node pointed to, which doubles the distance. Five
joins span 32 levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import broadcast_if_small, checkpointed, running_total

BLOCK_LEVELS = 8
NO_STEPS = "array<struct<left:string,right:string>>"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(*fields: Column) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its text, or ``-`` if null, so no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return sha256(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _at(nodes: Column, i: Column) -> Column:
    return F.coalesce(F.get(nodes, i), F.lit(""))


def _parents(nodes: Column) -> Column:
    """Hashes of every two consecutive nodes; the last may be alone."""
    pairs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, 1))
    return F.transform(pairs, lambda i: sha256(F.concat(_at(nodes, 2 * i), _at(nodes, 2 * i + 1))))


def _siblings(nodes: Column, i: Column) -> Column:
    """The sibling to the left or to the right of a node, '' where there is none."""
    odd = i % 2 == 1
    return F.struct(F.when(odd, _at(nodes, i - 1)).otherwise("").alias("left"),
                    F.when(odd, F.lit("")).otherwise(_at(nodes, i + 1)).alias("right"))


def _inner_nodes(leaves: DataFrame, highest: int) -> DataFrame:
    """``grp, height, level, at, node, siblings, children`` of all nodes above ``leaves``; children are of level 1 only.

    A task hashes eight levels over a block of 256 consecutive nodes. The blocks' topmost nodes are the next round's lowest.
    """
    rounds, nodes = [], leaves
    for base in range(0, highest, BLOCK_LEVELS):
        top = base + BLOCK_LEVELS
        blocks = (nodes.groupBy("grp", "height", F.shiftright("at", BLOCK_LEVELS).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("at", "node")))["node"].alias("n0")))
        for i in range(BLOCK_LEVELS):
            blocks = blocks.withColumn(f"n{i + 1}", _parents(F.col(f"n{i}")))

        def rows(i: int) -> Column:
            def row(node: Column, j: Column) -> Column:
                children = F.struct(_at(F.col("n0"), 2 * j).alias("first"), _at(F.col("n0"), 2 * j + 1).alias("second"))
                return F.struct(F.lit(base + i).alias("level"), (F.shiftleft("block", BLOCK_LEVELS - i) + j).alias("at"),
                                node.alias("node"), _siblings(F.col(f"n{i}"), j).alias("siblings"),
                                F.when(F.lit(base + i == 1), children).alias("children"))
            return F.when(F.col("height") >= base + i, F.transform(F.col(f"n{i}"), row))

        levels = [rows(i) for i in range(1 if base == 0 else 0, BLOCK_LEVELS + 1)]
        found = checkpointed(blocks.select("grp", "height", F.explode(F.flatten(F.array_compact(F.array(*levels)))).alias("found"))
                             .select("grp", "height", "found.*"))
        goes_on = (F.col("level") == top) & (F.col("height") > top)
        rounds.append(found.filter(~goes_on))
        nodes = found.filter(goes_on).select("grp", "height", "at", "node")
    inner = rounds[0]
    for found in rounds[1:]:
        inner = inner.union(found)
    return inner


def _joined(lower: DataFrame, upper: DataFrame, span: int) -> DataFrame:
    """``lower`` nodes with the steps of the ``upper`` nodes ``span`` levels above them appended to theirs."""
    above = upper.select(F.col("grp").alias("of"), (F.col("level") - span).alias("below"), F.col("at").alias("ancestor"), F.col("steps").alias("more"))
    same = ((F.col("grp") == F.col("of")) & (F.col("level") == F.col("below")) & (F.shiftright("at", span) == F.col("ancestor")))
    return (lower.join(broadcast_if_small(above, 100_000 // span), same, "left")
            .withColumn("steps", F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")))
            .drop("of", "below", "ancestor", "more"))


def proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs and roots of the trees of ``leaves``: ``grp`` (not null), ``at`` (0, 1, 2... in each group) and ``node``.

    The first result is ``leaves`` with ``steps``: on each level the sibling's hash, as ``left`` or ``right`` of the path.
    The second has a row per group: ``grp, root``. A lone leaf is its group's root and has no steps.
    """
    last = leaves.groupBy("grp").agg(F.max("at").alias("last"))
    heights = checkpointed(last.select("grp", F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0).alias("height")))
    highest = heights.agg(F.max("height")).first()[0] or 0
    sized = leaves.select("grp", "at", "node").join(broadcast_if_small(heights), "grp")
    lone = sized.filter("height = 0").select("grp", F.col("node").alias("root"))
    none = F.array().cast(NO_STEPS)
    if not highest:
        return leaves.withColumn("steps", none), lone
    inner = _inner_nodes(sized.select("grp", "height", "at", "node"), highest)
    held = inner.select("grp", "level", "at", "children",
                        F.when(F.col("level") < F.col("height"), F.array("siblings")).otherwise(none).alias("steps"))
    # Leaves need the nodes of level 1 only, and these need fewer and fewer nodes above them as the span doubles.
    lowest, upper, span = held.filter("level = 1"), held.filter("level > 1").drop("children"), 1
    while span < highest:
        lowest = _joined(lowest, upper.filter(F.col("level") == 1 + span), span)
        at = F.col("level") - 1
        upper = checkpointed(_joined(upper.filter((at > span) & (at % (2 * span) == 0)), upper.filter((at > span) & (at % (2 * span) == span)), span))
        span *= 2
    parents = lowest.select(F.col("grp").alias("of"), F.col("at").alias("parent"), "children", F.col("steps").alias("more"))
    odd = F.col("at") % 2 == 1
    own = F.struct(F.when(odd, F.col("children.first")).otherwise("").alias("left"),
                   F.when(odd, F.lit("")).otherwise(F.col("children.second")).alias("right"))
    steps = F.when(F.col("children").isNull(), none).otherwise(F.concat(F.array(own), "more"))
    found = leaves.join(parents, (F.col("grp") == F.col("of")) & (F.shiftright("at", 1) == F.col("parent")), "left")
    roots = lone.union(inner.filter("level = height").select("grp", "node"))
    return found.select(*leaves.columns, steps.alias("steps")), roots


def folded(leaf: Column, steps: Column) -> Column:
    """The root that the hash of a row leads to with the siblings of a proof."""
    return F.aggregate(steps, leaf, lambda node, step: sha256(F.concat(step["left"], node, step["right"])))


def proof_digest(steps: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf's to the root's, left to right on each level."""
    return sha256(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def manifest(docs: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """Every row with its place in the Merkle tree of all rows.

    ``leaf`` is the hash of a row. Rows of equal ``group`` (null is one too) form a tree in ascending ``order`` (nulls first,
    then by hash; repeated rows are leaves of their own), and the groups' roots form the tree above, null first, then by
    the bytes of the group's text. Columns pass through unless they have the name of a result column. Adds ``leaf``,
    ``subroot`` (the group's), ``root`` and ``proof``, the siblings from the leaf to the root. No rows give no root.
    """
    others = [c for c in docs.columns if c not in ("leaf", "subroot", "root", "proof")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(group).cast("string").alias("name"), F.col(order).alias("key"), leaf.alias("node"))
    placed = checkpointed(running_total(rows, ["name", "key", "node"], F.lit(1), "place").drop("key"))
    first = placed.groupBy("name").agg(F.min("place").alias("first"))
    groups = checkpointed(running_total(first, ["name"], F.lit(1), "grp")).withColumnRenamed("name", "of")
    leaves = (placed.join(broadcast_if_small(groups), F.col("name").eqNullSafe(F.col("of")))
              .select("row", "grp", (F.col("place") - F.col("first")).alias("at"), "node"))
    found, subroots = proofs(leaves)
    subroots = checkpointed(subroots)
    above, root = proofs(subroots.select(F.lit(0).cast("long").alias("grp"), F.col("grp").alias("at"), F.col("root").alias("node")))
    tops = above.select(F.col("at").alias("of"), F.col("node").alias("subroot"), F.col("steps").alias("above"))
    top = root.first()
    return found.join(broadcast_if_small(tops, 20_000), F.col("grp") == F.col("of")).select(
        "row.*", F.col("node").alias("leaf"), "subroot", F.lit(top["root"] if top else None).cast("string").alias("root"),
        F.concat("steps", "above").alias("proof"))
