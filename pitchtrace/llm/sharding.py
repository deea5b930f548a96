"""Shards that all match the mixture, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked. A row's fractional rank says how far along its
source it lies, so in order of fractional rank every stretch holds every source in proportion. Cutting that order
evenly gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import broadcast_if_small, running_total


def interleaved_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, without gaps) to every row.

    Needs ``doc_id`` and ``source``; all other columns pass through unless they are named ``shard`` or ``slot``.
    A null source is a source of its own. Rows that share id and source may swap places. With fewer rows than
    shards some shards stay empty.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*others).alias("row"), "source", F.col("doc_id").alias("id"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"))
    ranked = running_total(keyed, ["source", "shuffle", "id"], F.lit(1), "rank")
    sources = ranked.groupBy(F.col("source").alias("name")).agg(
        F.min("rank").alias("first"), F.count(F.lit(1)).alias("rows"))
    share = (F.col("rank") - F.col("first") + 0.5) / F.col("rows")
    placed = running_total(
        ranked.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name"))).select(
            "row", "source", "shuffle", "id", share.alias("share")),
        ["share", "source", "shuffle", "id"], F.lit(1), "place")
    total = placed.count()
    shard = F.expr(f"(place * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")  # the least place that falls in the shard
    return (placed.withColumn("shard", shard)
            .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot")))
