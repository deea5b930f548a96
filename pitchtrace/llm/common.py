"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.session import shared_dir

LEAST_LONG = -(1 << 63)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
T = TypeVar("T")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later reads survive lost executors, and Spark removes the files once nothing refers to them.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that doesn't exist yet, in the cluster's shared folder, for files that a job writes."""
    return f"{shared_dir(spark)}/{label}-{uuid4().hex}"


def releasing_memory(results: Iterator[T]) -> Iterator[T]:
    """``results`` of a task; after the last, memory that Arrow holds for reuse goes back to the system.

    Python workers outlive their tasks, and would hold it while the executor does other work.
    """
    yield from results
    pa.default_memory_pool().release_unused()


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` does exactly that on pure ASCII text, and is much faster than ``translate``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def running_total(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over all rows before this one in ``order``.

    The rows are dealt into sorted ranges, each range sums its own rows, and a table of one row
    per range carries the sums across. No task sees more than a range. Nulls sort first; rows
    that are equal in every column of ``order`` follow each other in any order.
    """
    rows = df.select(F.struct("*").alias("row"), *[F.col(c).alias(f"key{i}") for i, c in enumerate(order)],
                     amount.cast("long").alias("amount"))
    keys = [f"key{i}" for i in range(len(order))]
    ranges = checkpointed(rows.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (ranges.groupBy("range").agg(F.sum("amount").alias("amount"))
             .select("range", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("base")))
    inside = Window.partitionBy("range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
            .join(bases, "range")
            .select("row.*", (F.col("base") + F.col("inside")).alias(name)))


def with_next(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add column ``name``: ``value`` of the next row in descending order of the long ``key``. The first row follows the last.

    Nulls come last; rows with equal keys follow each other by a hash of ``value``. The rows are dealt into ranges of keys,
    eight for each shuffle partition, and each range also gets the row that follows it. The driver sees only the bounds of the
    ranges, as in any range partitioning.
    """
    ranges = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.drop(name).select(F.struct("*").alias("row"), F.coalesce(key, F.lit(LEAST_LONG)).alias("place"), F.xxhash64(value).alias("tie"))
    cuts = rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    bounds = np.unique(np.array([min(int(c), -LEAST_LONG - 1) for c in cuts], np.int64))

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy()).astype(np.int32))

    # The first row of each range is the guest of the range above, that of the highest range the guest of the lowest.
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    firsts = (rows.select("place", "tie").groupBy(range_of("place").alias("range")).agg(F.max(F.struct("place", "tie")).alias("first"))
              .select("first.*", above.alias("above")))
    own = F.struct(range_of("place").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("above").alias("range"), F.lit(True).alias("guest"))
    dealt = (rows.join(F.broadcast(firsts), ["place", "tie"], "left")
             .select("row", "place", "tie", F.explode(F.array_compact(F.array(own, F.when(F.col("above").isNotNull(), guest)))).alias("at"))
             .select("row", "place", "tie", "at.*"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), F.desc("tie"))
    # The whole row, as a field of it would be copied out before the shuffle.
    return dealt.withColumn("next", F.lead("row").over(order)).where("not guest").select("row.*", F.col("next")[value].alias(name))


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``max_rows`` rows; Spark chooses the join otherwise."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
