"""Repeating collapsed rows as often as they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 10_000


def expand_copies(rows: DataFrame, copies: str, keys: list[str], repeated: DataFrame | None = None,
                  block: int = BLOCK) -> DataFrame:
    """Each row as often as its ``copies`` column says, numbered from 1 in ``copy``.

    Rows of up to ``block`` copies are repeated where they are. Larger counts are cut into blocks, which are dealt out
    by ``keys`` and block before they are expanded, so the copies of one row come from many tasks. ``repeated`` may
    list the few groups (by columns of ``rows`` without nulls) that can hold such counts: where there are none, Spark
    then doesn't compute ``rows`` again to look for them.
    """
    one = F.lit(1).cast("long")
    few = rows.where(F.col(copies) <= block).withColumn("copy", F.explode(F.sequence(one, F.col(copies).cast("long"))))
    many = rows.where(F.col(copies) > block)
    if repeated is not None:
        many = many.join(F.broadcast(repeated), repeated.columns, "left_semi")
    starts = F.sequence(one, F.col(copies).cast("long"), F.lit(block).cast("long"))
    dealt = many.withColumn("block_start", F.explode(starts)).repartition(*keys, "block_start")
    end = F.least(F.col("block_start") + F.lit(block - 1), F.col(copies))
    blocks = dealt.withColumn("copy", F.explode(F.sequence("block_start", end))).drop("block_start")
    return few.unionByName(blocks)
