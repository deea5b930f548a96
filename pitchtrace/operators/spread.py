"""Spread: summed pairwise distance between all objects seen in a frame.

Pairs come from a self-join on (match_id, frame), so its groups are bounded
by the objects in one camera view. Exact copies of a row are collapsed
before the join into one row with a count, and a pair carries the product
of its two counts: a repeated record multiplies a weight instead of
squaring the join. Distances are summed as whole millionths, so totals and
ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.functions.clock import shift_clock
from pitchtrace.functions.geometry import from_micros, planar_distance, to_micros
from pitchtrace.operators.copies import BLOCK, expand_copies
from pitchtrace.operators.frames import frame_clocks

FPS = 10
BUCKET_SECONDS = 120
BUCKET_FRAMES = FPS * BUCKET_SECONDS


def weighted_positions(observations: DataFrame) -> DataFrame:
    """Distinct positions of identified objects, with the number of exact copies of each."""
    return (observations.where(F.col("trackable_object").isNotNull())
            .groupBy("match_id", "frame", "trackable_object", "x", "y")
            .agg(F.count(F.lit(1)).alias("copies")))


def weighted_pairs(observations: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) per frame with distance and ``weight`` (copies of a x copies of b)."""
    return pairs_of_positions(weighted_positions(observations))


def pairs_of_positions(positions: DataFrame) -> DataFrame:
    """``weighted_pairs`` of positions that are collapsed already; without a shuffle if they are stored by frame."""
    a = positions.select("match_id", "frame", F.col("trackable_object").alias("object_a"),
                         F.col("x").alias("xa"), F.col("y").alias("ya"), F.col("copies").alias("wa"))
    b = positions.select("match_id", "frame", F.col("trackable_object").alias("object_b"),
                         F.col("x").alias("xb"), F.col("y").alias("yb"), F.col("copies").alias("wb"))
    return (a.join(b, ["match_id", "frame"]).where(F.col("object_a") < F.col("object_b"))
            .select("match_id", "frame", "object_a", "object_b",
                    planar_distance(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb")).alias("distance"),
                    (F.col("wa") * F.col("wb")).alias("weight")))


def pairwise_distances(observations: DataFrame) -> DataFrame:
    """One row per pair of rows in a frame with a.trackable_object < b.trackable_object."""
    # The pairs' join drops these rows anyway; without them here, the check for many copies reads the same shuffle.
    positions = weighted_positions(observations.where(F.col("match_id").isNotNull() & F.col("frame").isNotNull()))
    # A product above BLOCK has a factor above its root.
    repeated = positions.where(F.col("copies") * F.col("copies") > BLOCK).select("match_id").distinct()
    return (expand_copies(pairs_of_positions(positions), "weight", ["match_id", "frame", "object_a", "object_b"], repeated)
            .select("match_id", "frame", "object_a", "object_b", "distance"))


def _buckets(observations: DataFrame, bucket: int) -> DataFrame:
    """Bucket totals, keeping the exact sum of millionths in ``total_micros``.

    Aggregated straight after the join, with partial aggregation before the
    shuffle, so only one row per task and bucket moves.
    """
    pairs = weighted_pairs(observations)
    return (pairs.withColumn("window_id", F.floor(F.col("frame") / F.lit(bucket)).cast("bigint"))
            .groupBy("match_id", "window_id")
            .agg(F.sum(to_micros(F.col("distance")) * F.col("weight")).alias("total_micros"),
                 F.min("frame").alias("initial_frame"),
                 F.max("frame").alias("final_frame"))
            .select("match_id", "window_id", from_micros(F.col("total_micros")).alias("total_distance"),
                    "initial_frame", "final_frame", "total_micros"))


def spread_by_window(observations: DataFrame, bucket: int = BUCKET_FRAMES) -> DataFrame:
    """Per match and bucket floor(frame / bucket): summed pair distance, first and last frame."""
    return _buckets(observations, bucket).drop("total_micros")


def ranked_spread_windows(observations: DataFrame, bucket: int = BUCKET_FRAMES) -> DataFrame:
    """Each match's buckets numbered 1, 2, ... by total descending, nulls last, then window_id."""
    buckets = _buckets(observations, bucket)
    order = Window.partitionBy("match_id").orderBy(F.col("total_micros").desc_nulls_last(), "window_id")
    return (buckets.withColumn("rank", F.row_number().over(order))
            .select("match_id", "window_id", "total_distance", "initial_frame", "final_frame", "rank"))


def spread_trend(observations: DataFrame, bucket: int = BUCKET_FRAMES) -> DataFrame:
    """Each bucket's spread next to the previous bucket of its match, and the change.

    The previous bucket is the nearest lower window_id that holds a pair. The
    window runs over one row per bucket, so a match contributes a few dozen
    rows to it, however many frames it has.
    """
    buckets = _buckets(observations, bucket)
    previous = Window.partitionBy("match_id").orderBy("window_id")
    return (buckets.withColumns({"previous_window_id": F.lag("window_id").over(previous),
                                 "previous_micros": F.lag("total_micros").over(previous)})
            .select("match_id", "window_id", "total_distance", "previous_window_id",
                    from_micros(F.col("previous_micros")).alias("previous_total_distance"),
                    from_micros(F.col("total_micros") - F.col("previous_micros")).alias("change")))


def _best_bucket(buckets: DataFrame) -> DataFrame:
    """Top bucket per match as an aggregate (largest total, nulls last, lowest window_id).

    A max over a struct is a plain aggregate with partial aggregation, so no
    match's buckets have to meet in one window partition.
    """
    key = F.struct(
        F.col("total_micros").isNotNull().alias("has_total"),
        F.col("total_micros"),
        (-F.col("window_id")).alias("neg_window"),
        F.col("window_id"), F.col("total_distance"), F.col("initial_frame"), F.col("final_frame"))
    best = buckets.groupBy("match_id").agg(F.max(key).alias("best"))
    return best.select("match_id", *[F.col("best")[c].alias(c) for c in
                                     ("window_id", "total_distance", "initial_frame", "final_frame")])


def window_start_clock(observations: DataFrame, frames: DataFrame, bucket: int = BUCKET_FRAMES,
                       seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per bucket: first frame with a pair, its clock as given, and that clock plus 120 s."""
    buckets = _buckets(observations, bucket).select("match_id", "window_id", "initial_frame")
    clocks = frame_clocks(frames, F.col("timestamp"), key_frame="initial_frame")
    return (buckets.join(clocks, ["match_id", "initial_frame"], "left")
            .select("match_id", "window_id", "initial_frame",
                    F.col("timestamp").alias("initial_timestamp"),
                    shift_clock(F.col("timestamp"), seconds).alias("final_timestamp")))


def highest_spread_2_minutes(observations: DataFrame, frames: DataFrame, bucket: int = BUCKET_FRAMES,
                             seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per match, the bucket with the largest spread, with its frames and clocks; sorted."""
    best = _best_bucket(_buckets(observations, bucket))
    clocks = frame_clocks(frames, F.col("timestamp"), key_frame="initial_frame")
    return (best.join(clocks, ["match_id", "initial_frame"], "left")
            .select("match_id", "window_id", F.col("total_distance").alias("max_distance"),
                    "initial_frame", "final_frame",
                    F.col("timestamp").alias("initial_timestamp"),
                    shift_clock(F.col("timestamp"), seconds).alias("final_timestamp"))
            .orderBy("match_id", "window_id", "initial_timestamp"))
