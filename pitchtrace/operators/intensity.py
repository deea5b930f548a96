"""The intensity reports: per-row series and the most intense five minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.clock import normalize_clock, shift_clock
from pitchtrace.operators.frames import frame_clocks
from pitchtrace.operators.movement import (TRAJECTORY, WINDOW_FRAMES, WINDOW_SECONDS,
                                           most_intense_windows, rolling_distance)


def intensity_series(observations: DataFrame, frames: DataFrame, span: int = WINDOW_FRAMES) -> DataFrame:
    """Per player row: its whole-second clock, position and forward five-minute distance.

    A frame with several distinct clocks gives a row for each; a frame with
    no frame row gives one row with a null clock.
    """
    rolled = rolling_distance(observations, span)
    clocks = frame_clocks(frames, normalize_clock(F.col("timestamp")))
    return (rolled.join(clocks, ["match_id", "frame"], "left")
            .select("match_id", "frame", "trackable_object", "timestamp", "x", "y",
                    F.col("sum_distance").alias("5min_sum_distance")))


def most_intense_5_minutes(observations: DataFrame, frames: DataFrame,
                           span: int = WINDOW_FRAMES, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per player and match, every start frame of a window with the largest distance.

    Clocks are looked up only for the winning frames. The result is sorted
    by match_id and trackable_object (then frame and clock).
    """
    winners = most_intense_windows(observations, span)
    clocks = frame_clocks(frames, normalize_clock(F.col("timestamp")))
    joined = winners.join(clocks, ["match_id", "frame"], "left")
    return (joined.select(
                *TRAJECTORY, "frame", "timestamp", "max_distance",
                (F.col("frame") + F.lit(span)).alias("final_frame"),
                shift_clock(F.col("timestamp"), seconds).alias("final_timestamp"))
            .orderBy("match_id", "trackable_object", "frame", "timestamp"))
