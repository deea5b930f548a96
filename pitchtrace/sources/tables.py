"""Reading the tracking and raw-input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchtrace import schemas

DECLARED = {
    "trackable_object": schemas.TRACKABLE_OBJECT,
    "match_archive": schemas.TRACKABLE_OBJECT,
    "match_corrections": schemas.TRACKABLE_OBJECT,
    "timeframe": schemas.TIMEFRAME,
    "tracking_lines": schemas.TRACKING_LINES,
    "match_documents": schemas.MATCH_DOCUMENTS,
    "match_manifest": schemas.MATCH_MANIFEST,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Giving the schema keeps ``match_id`` a string even in a folder partitioned
    by it, and makes the scan fail loudly on a drifted file.
    """
    return read_path(spark, table_path(tables_dir, name), DECLARED.get(name))


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table, with ``schema`` when given, columns in the schema's order.

    A folder partitioned by a column lists that column last; selecting the
    declared order gives the same columns whether the table is partitioned or not.
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
