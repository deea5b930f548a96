"""Ingest: raw tracking lines and match documents into eight flat Parquet tables.

Every job validates all listed input before it writes anything: the parsed
records are first staged in the shared ``spark.checkpoint.dir``,
and that write fails on the first rejected line, so a bad file leaves
earlier output untouched. Staging also cuts the lineage, so each table is
written from compressed columns without parsing JSON again.
Outputs are written with Spark's overwrite, so a rerun after a stop gives
the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace import schemas
from pitchtrace.operators import metadata as meta
from pitchtrace.operators.normalize import replace_matches, timeframe_table, trackable_object_table
from pitchtrace.operators.quality import table_shapes
from pitchtrace.operators.spread import spread_by_window
from pitchtrace.functions.json_text import is_json_object
from pitchtrace.session import stage
from pitchtrace.sources import files
from pitchtrace.sources.documents import document_schema, parse_documents
from pitchtrace.sources.manifest import listed_matches, select_matches
from pitchtrace.sources.tables import read_path, table_path
from pitchtrace.sources.tracking import validated_scan

LOG = logging.getLogger("pitchtrace.ingest")

TRACKING_TABLES = ("trackable_object", "timeframe")
METADATA_TABLES = ("matches", "stadiums", "teams", "coaches", "competition", "players")
_FLAT = {"trackable_object": schemas.TRACKABLE_OBJECT, "timeframe": schemas.TIMEFRAME}


def validated_records(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Staged frame records of the listed files; fails on any rejected line."""
    return stage(validated_scan(select_matches(manifest, lines)))


def listed_documents(manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents named by the manifest, staged; fails if one is missing or not an object."""
    listed = listed_matches(manifest).select("match_id", "metadata_file")
    joined = listed.join(documents, listed["metadata_file"] == documents["file_name"], "left")
    problem = (F.when(F.col("document").isNull(), F.lit("missing"))
               .when(~is_json_object(F.col("document")), F.lit("not a JSON object")))
    message = F.concat(F.lit("match document "), F.col("metadata_file"), F.lit(" of match "),
                       F.col("match_id"), F.lit(": "), problem)
    checked = joined.where(F.when(problem.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return stage(checked.select("file_name", "document").dropDuplicates(["file_name"]))


def write_table(df: DataFrame, out_dir: str, name: str, by_match: bool = False) -> None:
    """Write ``<out_dir>/<name>.parquet``, replacing earlier output; one folder per match if asked.

    For folders per match the rows are first brought together by match, so that a match has few files; Spark
    spreads a very large match over several tasks.
    """
    if by_match:
        df = df.hint("rebalance", "match_id")
    writer = df.write.mode("overwrite")
    if by_match:
        writer = writer.partitionBy("match_id")
    writer.parquet(table_path(out_dir, name))


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_path(spark, table_path(out_dir, name), _FLAT.get(name))


def shapes_of(spark: SparkSession, out_dir: str, names) -> DataFrame:
    """Row and column count of each written table, counted from its files once and logged.

    The result is the handful of counted rows, so returning it does not count
    the tables again.
    """
    rows = table_shapes({name: read_output(spark, out_dir, name) for name in names}).collect()
    for row in rows:
        LOG.info("%s shape: (%d, %d)", row["table_name"], row["n_rows"], row["n_cols"])
    return spark.createDataFrame(rows, schemas.SHAPES)


def _write_tracking(records: DataFrame, out_dir: str) -> None:
    write_table(trackable_object_table(records), out_dir, "trackable_object", by_match=True)
    write_table(timeframe_table(records), out_dir, "timeframe", by_match=True)


def _write_metadata(docs: DataFrame, out_dir: str) -> None:
    schema = document_schema(docs)
    parsed = parse_documents(docs, schema)
    builders = {
        "matches": meta.matches_table, "stadiums": meta.stadiums_table, "teams": meta.teams_table,
        "coaches": meta.coaches_table, "competition": meta.competition_table, "players": meta.players_table,
    }
    for name in METADATA_TABLES:
        write_table(builders[name](parsed, schema), out_dir, name)


def ingest_tracking(spark: SparkSession, manifest: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Listed tracking files into trackable_object and timeframe; returns their shapes."""
    records = validated_records(manifest, lines)
    _write_tracking(records, out_dir)
    return shapes_of(spark, out_dir, TRACKING_TABLES)


def ingest_metadata(spark: SparkSession, manifest: DataFrame, documents: DataFrame, out_dir: str) -> DataFrame:
    """Listed match documents into the six metadata tables; returns their shapes."""
    docs = listed_documents(manifest, documents)
    _write_metadata(docs, out_dir)
    return shapes_of(spark, out_dir, METADATA_TABLES)


def ingest_matches(spark: SparkSession, manifest: DataFrame, lines: DataFrame, documents: DataFrame,
                   out_dir: str) -> DataFrame:
    """All eight tables of the listed matches; validates tracking and documents before writing."""
    records = validated_records(manifest, lines)
    docs = listed_documents(manifest, documents)
    _write_tracking(records, out_dir)
    _write_metadata(docs, out_dir)
    return shapes_of(spark, out_dir, TRACKING_TABLES + METADATA_TABLES)


def ingest_raw_files(spark: SparkSession, manifest: DataFrame, tracking_dir: str, documents_dir: str, out_dir: str) -> DataFrame:
    """As ``ingest_matches``, from the files that the manifest names in two folders; returns the observations.

    No other file is opened. The job fails before it writes if a listed file is missing or holds anything that ingest rejects.
    """
    listed = listed_matches(manifest).select("metadata_file", "tracking_file").collect()  # the matches of one delivery
    lines = files.tracking_lines(spark, tracking_dir, sorted({r["tracking_file"] for r in listed}))
    documents = files.match_documents(spark, documents_dir, sorted({r["metadata_file"] for r in listed}))
    ingest_matches(spark, manifest, lines, documents, out_dir)
    return read_output(spark, out_dir, "trackable_object")


def ingest_new_matches(spark: SparkSession, manifest: DataFrame, lines: DataFrame,
                       observations: DataFrame, frames: DataFrame, out_dir: str) -> DataFrame:
    """Merge listed matches into existing tables, replacing whole matches; returns the new observations.

    The merged tables go to ``out_dir``, which must not be where the existing
    tables are read from.
    """
    records = validated_records(manifest, lines)
    ids = listed_matches(manifest).select("match_id")
    write_table(replace_matches(observations, trackable_object_table(records), ids),
                out_dir, "trackable_object", by_match=True)
    write_table(replace_matches(frames, timeframe_table(records), ids), out_dir, "timeframe", by_match=True)
    return read_output(spark, out_dir, "trackable_object")


def store_spread(observations: DataFrame, table_dir: str) -> None:
    """Write the two-minute spread totals of all matches, with a folder per match."""
    write_table(spread_by_window(observations), table_dir, "spread_by_window", by_match=True)


def refresh_spread(spark: SparkSession, manifest: DataFrame, lines: DataFrame, table_dir: str) -> DataFrame:
    """Recompute the stored spread totals of the listed matches from their files; returns all stored totals.

    Only the new files are read, and only the listed matches' folders are written. A bad line fails the job
    before anything is written, and running it again gives the same table.
    """
    records = validated_records(manifest, lines)
    totals = stage(spread_by_window(trackable_object_table(records)))
    overwrite_matches(totals, manifest, table_path(table_dir, "spread_by_window"))
    return read_path(spark, table_path(table_dir, "spread_by_window"), totals.schema)


def parquet_roundtrip(spark: SparkSession, observations: DataFrame, frames: DataFrame, out_dir: str) -> DataFrame:
    """Write both tracking tables one folder per match and read the observations back."""
    write_table(observations, out_dir, "trackable_object", by_match=True)
    write_table(frames, out_dir, "timeframe", by_match=True)
    return read_output(spark, out_dir, "trackable_object")


def overwrite_matches(fresh: DataFrame, manifest: DataFrame, path: str) -> None:
    """Replace the matches listed in ``manifest`` by ``fresh`` in a table with a folder per match; no other folder is touched."""
    (fresh.hint("rebalance", "match_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("match_id").parquet(path))
    empty = manifest.select("match_id").distinct().join(fresh.select("match_id").distinct(), "match_id", "left_anti")
    for row in empty.collect():  # at most the matches of one delivery
        fresh.drop("match_id").limit(0).write.mode("overwrite").parquet(f"{path}/match_id={row['match_id']}")


def replace_matches_in_place(spark: SparkSession, manifest: DataFrame, lines: DataFrame, table_dir: str,
                             names: tuple[str, ...] = TRACKING_TABLES) -> DataFrame:
    """Replace the listed matches inside the match-partitioned tables ``names`` at ``table_dir``.

    Spark's dynamic partition overwrite rewrites only the ``match_id`` folders
    that receive new rows, so the cost follows the new files, not the table.
    The folder of a listed match without new rows is overwritten with an empty
    table. A bad line fails the job before anything is written, and a rerun
    after a stop gives the same tables. Match ids are numbers as text, which
    folder names hold unchanged. Returns the observations.
    """
    records = validated_records(manifest, lines)
    builders = {"trackable_object": trackable_object_table, "timeframe": timeframe_table}
    for name in names:
        overwrite_matches(builders[name](records), manifest, table_path(table_dir, name))
    return read_output(spark, table_dir, "trackable_object")
