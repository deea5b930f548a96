"""From nested frame records to the flat observation and frame tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace import schemas

OBSERVATION_COLUMNS = [f.name for f in schemas.TRACKABLE_OBJECT.fields]
FRAME_COLUMNS = [f.name for f in schemas.TIMEFRAME.fields]


def trackable_object_table(records: DataFrame) -> DataFrame:
    """One row per element of each record's ``data``; an empty list gives no row.

    ``records`` holds match_id, frame and data (as from ``tracking_scan``).
    ``inline`` unnests the array of structs inside the scan's stage.
    """
    return (records.select("frame", "match_id", F.inline("data"))
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRACKABLE_OBJECT.fields]))


def corner_columns(corners) -> list:
    """The first eight corner values as columns a..h; null when absent."""
    return [F.get(corners, i).alias(name) for i, name in enumerate(schemas.CORNER_COLUMNS)]


def image_corners(records: DataFrame) -> DataFrame:
    """match_id, frame and a..h from each record's corner projection."""
    return records.select("match_id", "frame", *corner_columns(F.col("image_corners_projection")))


def timeframe_table(records: DataFrame) -> DataFrame:
    """One row per frame record: clock, period, possession and camera corners."""
    return records.select(
        "frame", "match_id", "timestamp", "period",
        F.col("possession")["group"].alias("possession_group"),
        F.col("possession")["trackable_object"].alias("possession_trackable_object"),
        *corner_columns(F.col("image_corners_projection")),
    )


def union_observations(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Append ``fresh`` observations to ``existing``, matching columns by name."""
    return (existing.select(*OBSERVATION_COLUMNS)
            .unionByName(fresh.select(*OBSERVATION_COLUMNS), allowMissingColumns=True))


def replace_matches(existing: DataFrame, fresh: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Rows of ``existing`` whose match is not listed, plus all of ``fresh``.

    A listed match loses every old row, even when its new file holds no
    rows. The listed ids are a small distinct set; the anti join broadcasts
    them when their measured size allows.
    """
    ids = listed_ids.select("match_id").distinct()
    kept = existing.join(ids, "match_id", "left_anti")
    return kept.select(*existing.columns).unionByName(fresh.select(*existing.columns))
