"""Match documents: one nested JSON object per file.

The schema is inferred across all documents in one distributed aggregate
(``schema_of_variant_agg``), then merged over the declared schema of the
documented fields, so every documented column exists with its type and any
other field adds a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtrace.functions.structs import merge_types, variant_schema_to_type


def _s(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


_L, _S, _B = T.LongType(), T.StringType(), T.BooleanType()

TEAM = T.StructType([_s("id", _L), _s("name", _S), _s("short_name", _S), _s("acronym", _S)])
COACH = T.StructType([_s("id", _L), _s("first_name", _S), _s("last_name", _S)])
STADIUM = T.StructType([_s("id", _L), _s("name", _S), _s("city", _S), _s("capacity", _S)])
COMPETITION = T.StructType([_s("id", _L), _s("area", _S), _s("name", _S), _s("gender", _S), _s("age_group", _S)])
SEASON = T.StructType([_s("id", _L), _s("start_year", _L), _s("end_year", _L), _s("name", _S)])
ROLE = T.StructType([_s("id", _L), _s("name", _S), _s("acronym", _S)])
PLAYER = T.StructType([
    _s("id", _L), _s("first_name", _S), _s("last_name", _S), _s("short_name", _S), _s("number", _L),
    _s("team_id", _L), _s("trackable_object", _L), _s("birthday", _S), _s("gender", _S), _s("role", ROLE),
    _s("start_time", _S), _s("yellow_card", _L), _s("red_card", _L), _s("goal", _L), _s("own_goal", _L),
    _s("injured", _B),
])

# The documented fields of a match document, in the order tables list them.
DOCUMENT = T.StructType([
    _s("id", _L), _s("home_team_score", _L), _s("away_team_score", _L), _s("date_time", _S), _s("status", _S),
    _s("stadium", STADIUM), _s("home_team", TEAM), _s("away_team", TEAM),
    _s("home_team_coach", COACH), _s("away_team_coach", COACH),
    _s("competition_edition", T.StructType([
        _s("id", _L), _s("name", _S), _s("competition", COMPETITION), _s("season", SEASON)])),
    _s("competition_round", T.StructType([
        _s("id", _L), _s("name", _S), _s("round_number", _L), _s("potential_overtime", _B)])),
    _s("ball", T.StructType([_s("trackable_object", _L)])),
    _s("players", T.ArrayType(PLAYER)),
])


def inferred_schema(documents: DataFrame) -> T.DataType:
    """The schema of all documents together, from one aggregate over them."""
    text = (documents.select(F.schema_of_variant_agg(F.try_parse_json("document")).alias("s"))
            .first()["s"])
    if text is None:
        return T.StructType([])
    return variant_schema_to_type(text)


def document_schema(documents: DataFrame) -> T.StructType:
    """Declared fields (with their types) merged with every other inferred field."""
    inferred = inferred_schema(documents)
    if not isinstance(inferred, T.StructType):
        inferred = T.StructType([])
    return merge_types(DOCUMENT, inferred)


def parse_documents(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """file_name and ``doc``: the document parsed with ``schema``."""
    return documents.select("file_name", F.from_json("document", schema).alias("doc"))


def metadata_scan(documents: DataFrame) -> DataFrame:
    """Each document as one nested row, with the schema inferred across all documents."""
    inferred = inferred_schema(documents)
    if not isinstance(inferred, T.StructType):
        inferred = T.StructType([])
    schema = merge_types(None, inferred)
    parsed = documents.select("file_name", F.from_json("document", schema).alias("doc"))
    return parsed.select("file_name", *[F.col("doc")[f.name].alias(f.name) for f in schema.fields])
