"""Positions stored by frame, so that reports on who was near whom need no shuffle.

All positions of a frame lie in one bucket, sorted. Spark then joins a frame's objects with each other bucket by bucket, as
often as such reports run; the rows are moved once, when they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRAME = ("match_id", "frame")
ROWS_PER_BUCKET = 1_000_000
COLUMNS = "match_id string, frame bigint, trackable_object bigint, x double, y double, copies bigint"


def buckets_for(rows: int, least: int) -> int:
    """As many buckets as keep a bucket near ``ROWS_PER_BUCKET`` rows, whatever the table's size, and at least ``least``.

    A task sorts a whole bucket, so this bounds its memory.
    """
    return max(-(-rows // ROWS_PER_BUCKET), least)


def write_positions(positions: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store ``positions`` (see ``spread.weighted_positions``) in the new folder ``path``, as a table of the session's catalog.

    Each bucket is one file, and one task joins it; see ``buckets_for``.
    """
    (positions.repartition(buckets, *FRAME).write.format("parquet").option("path", path)
     .bucketBy(buckets, *FRAME).sortBy(*FRAME).saveAsTable(table))
    return positions.sparkSession.table(table)


def open_positions(spark: SparkSession, table: str, path: str, buckets: int) -> DataFrame:
    """Positions that another session stored, under the name ``table`` here; ``buckets`` as they were written."""
    keys = ", ".join(FRAME)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COLUMNS}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)
