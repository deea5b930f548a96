"""Passing network: how often the ball went from one player to a team-mate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.operators.possession import CHUNK_FRAMES

STATE = ("period", "possession_group", "possession_trackable_object")


def _changes(frames: DataFrame, chunk: int) -> DataFrame:
    """The frames at which period, team or player in possession change, and the first frame of each chunk.

    A frame whose records disagree has all three unknown. Frames between two changes say nothing new, so a
    match shrinks from its frames to its changes before its order is followed as a whole.
    """
    state = F.struct(*STATE)
    single = (frames.groupBy("match_id", "frame").agg(F.min(state).alias("low"), F.max(state).alias("high"))
              .select("match_id", "frame", F.when(F.col("low") == F.col("high"), F.col("low")).alias("state"))
              .withColumn("chunk", F.floor(F.col("frame") / F.lit(chunk)).cast("bigint")))
    in_chunk = Window.partitionBy("match_id", "chunk").orderBy("frame")
    return (single.withColumns({"before": F.lag("state").over(in_chunk), "place": F.row_number().over(in_chunk)})
            .where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
            .select("match_id", "frame", *[F.col("state")[name].alias(name) for name in STATE]))


def passing_network(frames: DataFrame, chunk: int = CHUNK_FRAMES) -> DataFrame:
    """Per match and team: passes from each player to each team-mate.

    A pass is a change of the player in possession while period and team stay known and the same in every
    recorded frame between. Frames that name no player don't end a pass; missing frame numbers don't either.
    """
    in_match = Window.partitionBy("match_id").orderBy("frame")
    spell = F.struct("period", "possession_group")
    known = F.col("period").isNotNull() & F.col("possession_group").isNotNull()
    held = (_changes(frames, chunk)
            .withColumn("broken", (~spell.eqNullSafe(F.lag(spell).over(in_match))).cast("int"))
            .withColumn("spell", F.sum("broken").over(in_match))
            .where(known & F.col("possession_trackable_object").isNotNull()))
    giver = F.lag("possession_trackable_object").over(Window.partitionBy("match_id", "spell").orderBy("frame"))
    return (held.select("match_id", "possession_group", giver.alias("from_object"),
                        F.col("possession_trackable_object").alias("to_object"))
            .where(F.col("from_object") != F.col("to_object"))
            .groupBy("match_id", "possession_group", "from_object", "to_object")
            .agg(F.count(F.lit(1)).alias("n_passes")))
