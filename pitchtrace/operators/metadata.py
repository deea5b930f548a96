"""Splitting parsed match documents into the six metadata tables.

Nothing is deduplicated: a team, coach, stadium or competition appears once
for every document it occurs in, as the per-match tables it comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtrace.functions.structs import flatten


def _field_type(schema: T.StructType, path: tuple[str, ...]) -> T.DataType:
    typ: T.DataType = schema
    for name in path:
        if not isinstance(typ, T.StructType):
            raise ValueError(f"{'.'.join(path)} is not a nested object path")
        typ = typ[name].dataType
    return typ


def _object_rows(parsed: DataFrame, schema: T.StructType, path: tuple[str, ...]) -> DataFrame:
    col = F.col("doc")
    for name in path:
        col = col[name]
    typ = _field_type(schema, path)
    return parsed.where(col.isNotNull()).select(*flatten(col, typ))


def matches_table(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """One wide row per document: every leaf path except players, joined with ``_``."""
    return parsed.select(*flatten(F.col("doc"), schema, skip=("players",)))


def stadiums_table(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """The stadium object of each document that has one."""
    return _object_rows(parsed, schema, ("stadium",))


def _two_sides(parsed: DataFrame, schema: T.StructType, home: str, away: str) -> DataFrame:
    return (_object_rows(parsed, schema, (home,))
            .unionByName(_object_rows(parsed, schema, (away,)), allowMissingColumns=True))


def teams_table(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Home and away team objects as rows, aligned by field name."""
    return _two_sides(parsed, schema, "home_team", "away_team")


def coaches_table(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Home and away coach objects as rows; a null coach gives no row."""
    return _two_sides(parsed, schema, "home_team_coach", "away_team_coach")


def competition_table(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """The competition object inside each document's competition edition."""
    return _object_rows(parsed, schema, ("competition_edition", "competition"))


def players_table(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per element of players, flattened, with the document id as text in match_id."""
    players = _field_type(schema, ("players",))
    if not isinstance(players, T.ArrayType):
        raise ValueError("players is not an array in these documents")
    element = players.elementType
    exploded = parsed.select(F.col("doc")["id"].cast("string").alias("_doc_id"),
                             F.explode("doc.players").alias("p"))
    leaves = [c for c in flatten(F.col("p"), element)]
    names = [n for n in _leaf_names(element) if n != "match_id"]
    return (exploded.select(*leaves, "_doc_id")
            .select(*names, F.col("_doc_id").alias("match_id")))


def _leaf_names(dtype: T.DataType, prefix: str = "") -> list[str]:
    if isinstance(dtype, T.StructType):
        out: list[str] = []
        for f in dtype.fields:
            out.extend(_leaf_names(f.dataType, f"{prefix}_{f.name}" if prefix else f.name))
        return out
    return [prefix]


def player_labels(parsed: DataFrame) -> DataFrame:
    """(match_id, trackable_object, player_id, short_name, team_id) for every listed player."""
    return (parsed.select(F.col("doc")["id"].cast("string").alias("match_id"),
                          F.explode("doc.players").alias("p"))
            .select("match_id",
                    F.col("p")["trackable_object"].alias("trackable_object"),
                    F.col("p")["id"].alias("player_id"),
                    F.col("p")["short_name"].alias("short_name"),
                    F.col("p")["team_id"].alias("team_id")))


def match_labels(parsed: DataFrame) -> DataFrame:
    """(match_id, date_time, home_team_name, away_team_name) per document."""
    return parsed.select(F.col("doc")["id"].cast("string").alias("match_id"),
                         F.col("doc")["date_time"].alias("date_time"),
                         F.col("doc")["home_team"]["name"].alias("home_team_name"),
                         F.col("doc")["away_team"]["name"].alias("away_team_name"))
