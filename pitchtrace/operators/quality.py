"""Data-quality reports and inspection: repeated frames, identity clashes, shapes, preview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace import schemas


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """(match_id, frame) keys with two or more frame rows, and how many distinct rows they hold.

    Two grouped counts, each with map-side partial aggregation: the first
    collapses exact copies, the second counts rows and distinct rows per key.
    Grouping treats nulls as equal.
    """
    cols = [f.name for f in schemas.TIMEFRAME.fields]
    per_row = frames.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("match_id", "frame")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))


def observation_clashes(observations: DataFrame) -> DataFrame:
    """Objects seen more than once in one frame: rows, distinct tracks, distinct positions.

    Exact copies are collapsed first. The rest is dealt out once, by object and frame; there the distinct values are
    numbered in order, so the highest number is their count and no row is repeated for it.
    """
    keys = ("match_id", "frame", "trackable_object")
    per_row = (observations.where(F.col("trackable_object").isNotNull())
               .groupBy(*keys, "track_id", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    seen = Window.partitionBy(*keys)
    track = F.dense_rank().over(seen.orderBy(F.col("track_id").asc_nulls_last()))
    position = F.dense_rank().over(seen.orderBy("x", "y"))
    several = per_row.withColumn("n_rows", F.sum("n").over(seen)).where(F.col("n_rows") >= 2)
    return (several.withColumns({"track": F.when(F.col("track_id").isNotNull(), track), "position": position})
            .groupBy(*keys)
            .agg(F.max("n_rows").alias("n_rows"),
                 F.coalesce(F.max("track"), F.lit(0)).cast("bigint").alias("n_tracks"),
                 F.max("position").cast("bigint").alias("n_positions")))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its row count (repeats included) and top-level column count."""
    rows = [df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_cols"))
            for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


PREVIEW_ORDER = ("match_id", "frame", "track_id", "trackable_object", "x", "y", "z")


def table_preview(observations: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` observations in a total order (nulls first); a top-k, not a full sort."""
    return (observations.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)
            .select(*[f.name for f in schemas.TRACKABLE_OBJECT.fields]))


def tracking_coverage(observations: DataFrame, frames: DataFrame) -> DataFrame:
    """Per match: frame records, distinct frames, frames with a tracked object, observations.

    ``objects_per_frame`` is observations over frames with an observation.
    Distinct frames are counted by grouping on (match_id, frame) first, with
    map-side partial aggregation, so no match has to meet in one task. A match
    present in only one table still gives a row, its other counts 0.
    """
    frame_side = (frames.groupBy("match_id", "frame").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("match_id").agg(F.sum("n").alias("n_frame_records"),
                                           F.count(F.lit(1)).alias("n_frames"),
                                           F.min("frame").alias("first_frame"),
                                           F.max("frame").alias("last_frame")))
    object_side = (observations.groupBy("match_id", "frame").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("match_id").agg(F.count(F.lit(1)).alias("n_frames_with_objects"),
                                            F.sum("n").alias("n_observations")))
    joined = frame_side.join(object_side, "match_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "match_id",
        F.coalesce("n_frame_records", zero).alias("n_frame_records"),
        F.coalesce("n_frames", zero).alias("n_frames"),
        F.coalesce("n_frames_with_objects", zero).alias("n_frames_with_objects"),
        F.coalesce("n_observations", zero).alias("n_observations"),
        (F.col("n_observations") / F.col("n_frames_with_objects")).alias("objects_per_frame"),
        "first_frame", "last_frame")


def clean_observations(observations: DataFrame) -> DataFrame:
    """Observations with repeats dropped, unknown players identified and one position per object and frame.

    Exact repeats become one row. A row without an id takes the one that the other rows of its track carry,
    if they agree. Of several rows of an object in a frame, the one of the longest track stays (then the
    lowest track id, x, y and z, nulls first). Rows whose player stays unknown are all kept.
    """
    columns = observations.columns
    track = ["match_id", "track_id"]
    # Dealt out by track before repeats are dropped, so that step and the totals of tracks share one shuffle.
    once = observations.repartition(*track).distinct()
    of_track = Window.partitionBy(*track)
    low, high = (f("trackable_object").over(of_track) for f in (F.min, F.max))
    named = once.withColumns({"only_id": F.when(low == high, low), "track_rows": F.count(F.lit(1)).over(of_track)})
    filled = named.withColumn("trackable_object", F.coalesce("trackable_object", "only_id"))
    best_first = Window.partitionBy("match_id", "frame", "trackable_object").orderBy(
        F.col("track_rows").desc(), *(F.col(c).asc_nulls_first() for c in ("track_id", "x", "y", "z")))
    return (filled.withColumn("place", F.row_number().over(best_first))
            .where((F.col("place") == 1) | F.col("trackable_object").isNull()).select(*columns))
