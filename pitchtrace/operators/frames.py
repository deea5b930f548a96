"""Attaching frame records (clock, period, possession, corners) to observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace import schemas
from pitchtrace.functions.clock import normalize_clock, shift_clock

FRAME_KEY = ("match_id", "frame")


def observations_with_frame(observations: DataFrame, frames: DataFrame) -> DataFrame:
    """Left join on (match_id, frame): one row per observation and matching frame row."""
    frame_cols = [f.name for f in schemas.TIMEFRAME.fields if f.name not in FRAME_KEY]
    obs_cols = [f.name for f in schemas.TRACKABLE_OBJECT.fields]
    joined = observations.alias("o").join(
        frames.alias("t"),
        (F.col("o.match_id") == F.col("t.match_id")) & (F.col("o.frame") == F.col("t.frame")),
        "left")
    return joined.select(*[F.col(f"o.{c}") for c in obs_cols], *[F.col(f"t.{c}") for c in frame_cols])


def frame_clocks(frames: DataFrame, clock: Column, key_frame: str = "frame") -> DataFrame:
    """Distinct (match_id, ``key_frame``, timestamp) over all frame rows.

    The distinct runs with map-side partial aggregation, so repeated frame
    records collapse before they are shuffled. Joining the few report rows
    against this table (a small fraction of the observation volume) is
    cheaper than filtering it by the report rows first, which would compute
    the report twice.
    """
    return (frames.select("match_id", F.col("frame").alias(key_frame), clock.alias("timestamp"))
            .distinct())


def clock_normalize(frames: DataFrame) -> DataFrame:
    """Each frame row's clock cut to whole seconds."""
    return frames.select("match_id", "frame", "timestamp", normalize_clock(F.col("timestamp")).alias("clock"))


def clock_shift(frames: DataFrame) -> DataFrame:
    """Each frame row's clock plus 120 s, and cut to whole seconds plus 300 s."""
    return frames.select(
        "match_id", "frame", "timestamp",
        shift_clock(F.col("timestamp"), 120).alias("plus_120"),
        shift_clock(F.col("timestamp"), 300, truncate=True).alias("plus_300"),
    )
