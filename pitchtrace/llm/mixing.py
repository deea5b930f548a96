"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same number of expected copies, its source's target over its size. The
expected copies are summed along the source, one random offset is added, and a document is emitted once for
each whole number its stretch of the sum crosses. Half of a source's documents are summed in rising order of size
and the other half in falling order, so that the words taken stay close to the target whatever the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.llm.common import broadcast_if_small, checkpointed, running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size`` with one row a source.

    Sources in order of code point, null last, get the weights in turn, and share ``share`` times all sizes. No
    target exceeds ``most`` times its source's size; what is above goes to the others by weight. Sources fill
    up in order of size over weight, so the level at which the rest share is found by one pass of sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    fills = (sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * most)
             .withColumn("fills_at", F.col("room") / F.col("weight")))
    fuller = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("room").over(fuller), F.lit(0.0))
    served = F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - filled) / (F.sum("weight").over(everything) - served)
    levels = fills.withColumn("level", level)
    final = F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("final").isNull() | (F.col("fills_at") < F.col("final")), F.col("room"))
        .otherwise(F.col("final") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id, text, source``; other columns pass through unless they have the name of a result column. Adds
    ``size`` (words), ``source_size``, ``target`` (both of the source), ``copies`` and ``taken`` (size times
    copies). No document has more than ``most`` copies, rounded up. Null sources are a source of their own, and
    texts without words are taken like others. The same rows and seed give the same mix; rows that are equal in
    id and size may swap places.
    """
    results = ("size", "source_size", "target", "copies", "taken")
    others = [c for c in docs.columns if c not in ("text", *results)]
    # Kept before sorting, which reads its rows twice: words are counted once.
    sized = checkpointed(docs.select(F.struct(*others).alias("row"), "source", F.col("doc_id").alias("id"),
                                     word_count(F.col("text")).alias("size")))
    shuffle = F.xxhash64("id", F.lit(seed))
    falling = F.pmod(shuffle, F.lit(2))
    ordered = (sized.withColumn("shuffle", shuffle).withColumn("falling", falling)
               .withColumn("step", F.col("size") * (1 - 2 * falling)))
    ranked = running_total(ordered, ["source", "falling", "step", "shuffle", "id"], F.lit(1), "rank")
    sources = ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("rank").alias("first"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    named = sources.select("source", "first").join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    named = named.select(F.col("source").alias("name"), "first", "source_size", "target")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("rank") - F.col("first")
    copies = F.floor((place + 1) * each + start) - F.floor(place * each + start)
    return (ranked.join(broadcast_if_small(named), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("copies", copies)
            .select("row.*", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
