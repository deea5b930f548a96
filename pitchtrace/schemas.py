"""Schemas of the raw tracking records and of the flat tracking tables."""

from __future__ import annotations

from pyspark.sql import types as T

CORNER_COLUMNS = ("a", "b", "c", "d", "e", "f", "g", "h")

OBSERVATION = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("trackable_object", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

POSSESSION = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("trackable_object", T.LongType()),
])

# One frame record, one JSON object per line of a tracking file.
FRAME_RECORD = T.StructType([
    T.StructField("frame", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("period", T.LongType()),
    T.StructField("possession", POSSESSION),
    T.StructField("image_corners_projection", T.ArrayType(T.DoubleType())),
    T.StructField("data", T.ArrayType(OBSERVATION)),
])

TRACKABLE_OBJECT = T.StructType([
    T.StructField("frame", T.LongType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("trackable_object", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

TIMEFRAME = T.StructType([
    T.StructField("frame", T.LongType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("period", T.LongType()),
    T.StructField("possession_group", T.StringType()),
    T.StructField("possession_trackable_object", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in CORNER_COLUMNS],
])

TRACKING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MATCH_DOCUMENTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("document", T.StringType()),
])

MATCH_MANIFEST = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("metadata_file", T.StringType()),
    T.StructField("tracking_file", T.StringType()),
])

SHAPES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_cols", T.LongType()),
])
