"""The match clock as read from the broadcast, carried forward to the observations after each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace import schemas

CHUNK_FRAMES = 12_000


def _chunk(chunk: int):
    return F.floor(F.col("frame") / F.lit(chunk)).cast("bigint")


def _carried(observations: DataFrame, readings: DataFrame) -> DataFrame:
    """Per match and chunk of frames: the last reading before the chunk, from a table of one row per chunk."""
    chunks = readings.select("match_id", "chunk", "reading").union(
        observations.select("match_id", "chunk", F.lit(None).cast("struct<frame:bigint,clock:string>")))
    last = chunks.groupBy("match_id", "chunk").agg(F.max("reading").alias("last"))
    before = Window.partitionBy("match_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return last.select("match_id", "chunk", F.last("last", ignorenulls=True).over(before).alias("carried"))


def observation_clock(observations: DataFrame, readings: DataFrame, chunk: int = CHUNK_FRAMES) -> DataFrame:
    """Every observation with ``clock``, the last known reading at or before its frame, and its age in frames.

    Readings (``match_id, frame, timestamp``) without a timestamp are unknown; of several in a frame the greatest text
    counts. Both columns are null before a match's first known reading. Readings are sorted in between the observations
    of their chunk of frames, so observations are shuffled once and no task holds a match.
    """
    known = (readings.where(F.col("timestamp").isNotNull() & F.col("match_id").isNotNull())
             .groupBy("match_id", "frame").agg(F.max("timestamp").alias("clock"))
             .select("match_id", "frame", _chunk(chunk).alias("chunk"), F.struct("frame", "clock").alias("reading")))
    names = [f.name for f in schemas.TRACKABLE_OBJECT.fields]
    seen = observations.select(*names).withColumn("chunk", _chunk(chunk))
    rows = known.unionByName(seen.withColumn("observed", F.lit(True)), allowMissingColumns=True)
    upto = Window.partitionBy("match_id", "chunk").orderBy("frame", F.col("observed").isNotNull())
    latest = F.last("reading", ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("latest", latest).where("observed").join(_carried(seen, known), ["match_id", "chunk"], "left")
    reading = F.coalesce("latest", "carried")
    return found.select(*names, reading["clock"].alias("clock"), (F.col("frame") - reading["frame"]).alias("age_frames"))
