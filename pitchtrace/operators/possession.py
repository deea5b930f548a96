"""Possession spells: runs of consecutive frame records held by the same team.

Records of a match are ordered by frame (then possession group, nulls
first, so conflicting repeats of a frame have a fixed order). A spell is a
maximal run of consecutive records with the same non-null possession group;
a record with no group ends the spell before it.

This is gaps-and-islands without a window over a whole match. Frames are cut
into chunks; within a chunk a lag finds where runs start, and the first
record of a chunk compares with the last record of the previous non-empty
chunk (a one-row-per-chunk table). Run numbers are the starts counted so
far: a running count within the chunk plus the starts of earlier chunks.
Repeated records are collapsed first with a map-side count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FPS = 10
CHUNK_FRAMES = 12_000


def possession_spells(frames: DataFrame, fps: int = FPS, chunk: int = CHUNK_FRAMES) -> DataFrame:
    """(match_id, possession_group, first_frame, last_frame, n_records, seconds) per spell.

    ``seconds`` is the frame span of the spell, first to last frame inclusive, at ``fps``.
    """
    records = (frames.select("match_id", "frame", F.col("possession_group").alias("grp"))
               .withColumn("chunk", F.floor(F.col("frame") / F.lit(chunk)).cast("bigint"))
               .groupBy("match_id", "chunk", "frame", "grp")
               .agg(F.count(F.lit(1)).alias("n")))

    ends = (records.groupBy("match_id", "chunk")
            .agg(F.max(F.struct("frame", "grp", "n")).alias("last")))
    before = F.lag("last").over(Window.partitionBy("match_id").orderBy("chunk"))
    ends = ends.withColumn("before", before).select(
        "match_id", "chunk", F.col("before")["grp"].alias("chunk_prev_grp"),
        F.col("before").isNotNull().alias("chunk_has_prev"))

    w = Window.partitionBy("match_id", "chunk").orderBy("frame", "grp")
    first = F.lag("frame").over(w).isNull()
    prev_grp = F.when(first, F.col("chunk_prev_grp")).otherwise(F.lag("grp").over(w))
    has_prev = F.when(first, F.col("chunk_has_prev")).otherwise(F.lit(True))
    starts = (~has_prev | ~F.col("grp").eqNullSafe(F.col("prev_grp"))).cast("bigint")
    flagged = (records.join(ends, ["match_id", "chunk"], "left")
               .withColumns({"prev_grp": prev_grp, "has_prev": has_prev})
               .withColumn("starts", starts)
               .withColumn("local_run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))

    earlier = Window.partitionBy("match_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (flagged.groupBy("match_id", "chunk").agg(F.sum("starts").alias("chunk_starts"))
               .withColumn("offset", F.coalesce(F.sum("chunk_starts").over(earlier), F.lit(0)))
               .select("match_id", "chunk", "offset"))
    runs = (flagged.join(offsets, ["match_id", "chunk"])
            .withColumn("run", F.col("offset") + F.col("local_run")))
    spells = (runs.groupBy("match_id", "run")
              .agg(F.max("grp").alias("possession_group"),
                   F.min("frame").alias("first_frame"),
                   F.max("frame").alias("last_frame"),
                   F.sum("n").alias("n_records"))
              .where(F.col("possession_group").isNotNull()))
    return spells.select(
        "match_id", "possession_group", "first_frame", "last_frame", "n_records",
        ((F.col("last_frame") - F.col("first_frame") + 1) / F.lit(float(fps))).alias("seconds"))
