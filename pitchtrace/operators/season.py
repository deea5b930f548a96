"""Season totals of players over all their matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.movement import distance_covered, peak_intensity

CARDS = {"goals": "goal", "yellow_cards": "yellow_card", "red_cards": "red_card"}


def _named_players(parsed: DataFrame) -> DataFrame:
    """One row per element of a document's players, with the season and match it names."""
    doc = F.col("doc")
    return (parsed.select(doc["competition_edition"]["season"]["id"].alias("season_id"), doc["id"].cast("string").alias("match_id"),
                          doc["date_time"].alias("date_time"), F.explode("doc.players").alias("p"))
            .select("season_id", "match_id", F.col("p.id").alias("player_id"), F.struct("date_time", "p.short_name").alias("named"),
                    F.col("p.trackable_object").alias("trackable_object"), *(F.col(f"p.{c}").alias(n) for n, c in CARDS.items()))
            .where(F.col("player_id").isNotNull()))


def player_season(observations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per season and player: matches, distance, most intense five minutes, goals and cards.

    A player named several times in a match counts once, with the most goals and cards given and all objects tracked as
    that player. The name is that of the latest document. Tracking is reduced to a row per match and object before it is joined.
    """
    named = _named_players(parsed)
    # Both totals read the same rows, so their repeats are collapsed and shuffled once.
    observations = observations.where(F.col("match_id").isNotNull() & F.col("trackable_object").isNotNull())
    tracked = (distance_covered(observations).select("match_id", "trackable_object", "total_distance", "n_observations")
               .join(peak_intensity(observations), ["match_id", "trackable_object"], "left"))
    key = ["season_id", "match_id", "player_id"]
    movement = (named.select(*key, "trackable_object").distinct().join(tracked, ["match_id", "trackable_object"])
                .groupBy("season_id", "player_id")
                .agg(F.count_distinct(F.when(F.col("n_observations") > 0, F.col("match_id"))).alias("n_tracked"), F.sum("total_distance").alias("total_distance"),
                     F.max("max_distance").alias("max_distance")))
    matches = named.groupBy(*key).agg(F.max("named").alias("named"), *(F.max(c).alias(c) for c in CARDS))
    in_match = F.col("match_id").isNotNull()
    seasons = (matches.groupBy("season_id", "player_id")
               .agg(F.max("named")["short_name"].alias("short_name"), F.count_if(in_match).alias("n_matches"),
                    *(F.coalesce(F.sum(F.when(in_match, F.col(c))), F.lit(0)).alias(c) for c in CARDS))
               .where("n_matches > 0"))
    same = seasons["season_id"].eqNullSafe(movement["season_id"]) & (seasons["player_id"] == movement["player_id"])
    return seasons.join(movement, same, "left").select(
        seasons["season_id"], seasons["player_id"], "short_name", "n_matches", F.coalesce("n_tracked", F.lit(0)).alias("n_tracked"),
        F.coalesce("total_distance", F.lit(0.0)).alias("total_distance"), "max_distance", *CARDS)
