"""Team reports: who played for whom, joined to tracking and possession.

Team membership comes from the match documents and holds per match: the same
object can play for another team in another match. Exact copies of a position
are collapsed by a grouping with map-side aggregation before any join, so a
record delivered many times costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import planar_distance
from pitchtrace.operators.metadata import player_labels
from pitchtrace.operators.movement import FPS, distance_covered, player_observations
from pitchtrace.operators.spread import BUCKET_FRAMES

CELL_METRES = 5
SIDES = {"home": "home team", "away": "away team"}


def finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def player_positions(observations: DataFrame) -> DataFrame:
    """Rows of identified players (no height) with a usable position."""
    return player_observations(observations).where(
        F.col("trackable_object").isNotNull() & finite(F.col("x")) & finite(F.col("y")))


def memberships(parsed: DataFrame) -> DataFrame:
    """Distinct (match_id, trackable_object, team_id) of the players listed in parsed match documents."""
    return (player_labels(parsed).select("match_id", "trackable_object", "team_id")
            .where(F.col("match_id").isNotNull() & F.col("trackable_object").isNotNull() & F.col("team_id").isNotNull())
            .distinct())


def player_heatmap(observations: DataFrame, metres: int = CELL_METRES, fps: int = FPS) -> DataFrame:
    """Per match, player and square of the pitch: the seconds spent there.

    Squares are aligned to the centre spot; an edge belongs to the higher square. A frame counts once
    for each square the player was seen in.
    """
    cell = {f"cell_{axis}": F.floor(F.col(axis) / F.lit(metres)).cast("bigint") for axis in ("x", "y")}
    return (player_positions(observations).withColumns(cell)
            .groupBy("match_id", "trackable_object", "cell_x", "cell_y")
            .agg((F.count_distinct("frame") / F.lit(float(fps))).alias("seconds")))


def team_compactness(observations: DataFrame, parsed: DataFrame, bucket: int = BUCKET_FRAMES) -> DataFrame:
    """Per match, bucket of frames and team: the mean distance of its players from their centroid.

    The centroid is that of the team's players seen in the same frame, so its window holds one team in one frame.
    """
    positions = (player_positions(observations)
                 .select("match_id", "frame", "track_id", "trackable_object", "x", "y").distinct())
    frame_of_team = Window.partitionBy("match_id", "frame", "team_id")
    return (positions.join(memberships(parsed), ["match_id", "trackable_object"])
            .withColumns({"centre_x": F.avg("x").over(frame_of_team), "centre_y": F.avg("y").over(frame_of_team)})
            .withColumn("window_id", F.floor(F.col("frame") / F.lit(bucket)).cast("bigint"))
            .groupBy("match_id", "window_id", "team_id")
            .agg(F.avg(planar_distance(F.col("x"), F.col("y"), F.col("centre_x"), F.col("centre_y")))
                 .alias("mean_distance"),
                 F.count(F.lit(1)).alias("n_positions")))


def ball_carrier_pressure(frames: DataFrame, observations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per match and player: how close the nearest opponent was while the player had the ball.

    An opponent is in a team that the carrier isn't in. Frames in which the carrier or every opponent is
    out of view don't count. Carriers meet only the objects of their own frame.
    """
    teams = (memberships(parsed).groupBy("match_id", "trackable_object")
             .agg(F.collect_set("team_id").alias("teams")))
    positions = (player_positions(observations).select("match_id", "frame", "trackable_object", "x", "y").distinct()
                 .join(teams, ["match_id", "trackable_object"]))
    carriers = frames.select("match_id", "frame", F.col("possession_trackable_object").alias("trackable_object"))
    carriers = carriers.where(F.col("trackable_object").isNotNull()).distinct()
    held = positions.join(carriers, ["match_id", "frame", "trackable_object"])
    others = positions.select("match_id", "frame", F.col("x").alias("other_x"), F.col("y").alias("other_y"),
                              F.col("teams").alias("other_teams"))
    gap = planar_distance(F.col("x"), F.col("y"), F.col("other_x"), F.col("other_y"))
    return (held.join(others, ["match_id", "frame"])
            .where(F.size(F.array_except("other_teams", "teams")) > 0)
            .groupBy("match_id", "frame", "trackable_object").agg(F.min(gap).alias("gap"))
            .groupBy("match_id", "trackable_object")
            .agg(F.count(F.lit(1)).alias("n_frames"), F.avg("gap").alias("mean_gap"), F.min("gap").alias("min_gap")))


def match_report(parsed: DataFrame, frames: DataFrame, observations: DataFrame, fps: int = FPS) -> DataFrame:
    """Two rows per match document with frame records: team, goals, possession and distance of each side.

    A frame delivered twice counts once. ``n_players`` counts the listed players that tracking has seen, and
    ``total_distance`` adds up what they covered; both are 0 for a side without any.
    """
    by_frame = frames.groupBy("match_id", "frame").agg(
        *[F.max(F.col("possession_group").eqNullSafe(group).cast("int")).alias(side) for side, group in SIDES.items()])
    possession = by_frame.groupBy("match_id").agg(
        *[(F.sum(side) / F.lit(float(fps))).alias(side) for side in SIDES])

    covered = distance_covered(observations).select("match_id", "trackable_object", "total_distance")
    listed = (parsed.select("file_name", F.col("doc")["id"].cast("string").alias("match_id"),
                            F.explode("doc.players").alias("player"))
              .select("file_name", "match_id", F.col("player")["team_id"].alias("team_id"),
                      F.col("player")["trackable_object"].alias("trackable_object")).distinct())
    distances = (listed.join(covered, ["match_id", "trackable_object"])
                 .groupBy("file_name", "team_id")
                 .agg(F.count(F.lit(1)).alias("n_players"), F.sum("total_distance").alias("total_distance")))

    doc = F.col("doc")
    sides = F.array(*[F.struct(
        F.lit(side).alias("side"), doc[f"{side}_team"]["id"].alias("team_id"), doc[f"{side}_team"]["name"].alias("team_name"),
        doc[f"{side}_team_score"].alias("goals"), F.col(side).alias("possession_seconds")) for side in SIDES])
    return (parsed.withColumn("match_id", doc["id"].cast("string"))
            .join(possession, "match_id")
            .select("file_name", "match_id", F.inline(sides))
            .join(distances, ["file_name", "team_id"], "left")
            .select("match_id", "side", "team_id", "team_name", "goals", "possession_seconds",
                    F.coalesce("n_players", F.lit(0).cast("bigint")).alias("n_players"),
                    F.coalesce("total_distance", F.lit(0.0)).alias("total_distance")))
