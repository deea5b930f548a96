"""Continuous tracking ingest with Structured Streaming.

New files of tracking lines (file_name, line_no, line) arriving in a folder
are parsed in micro-batches. Good lines append observations and frame rows;
rejected lines go to a quarantine table with their reason, and never stop
the stream. Each micro-batch writes to folders named by its batch id with
overwrite, and the stream's checkpoint records which files each batch read,
so a restart re-runs an unfinished batch in place: no line is lost or
written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace import schemas
from pitchtrace.operators.normalize import timeframe_table, trackable_object_table
from pitchtrace.sources.files import TRACKING_FILES, numbered_lines, split_lines
from pitchtrace.sources.tables import read_path
from pitchtrace.sources.tracking import parse_records, rejection_reason

MATCH_FROM_FILE = r"^(.*)_tracking\.txt$"
NEVER = "36500d"
OUTPUTS = ("trackable_object", "timeframe", "quarantine")

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"


def _match_id(file_name):
    extracted = F.regexp_extract(file_name, MATCH_FROM_FILE, 1)
    return F.when(F.regexp_like(file_name, F.lit(MATCH_FROM_FILE)), extracted)


def parse_batch(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch with ``record``, ``reason`` and ``match_id``. Lines of text files are numbered first."""
    if "line_no" not in batch.columns:
        batch = numbered_lines(batch)
    return (parse_records(batch)
            .withColumn("reason", rejection_reason(F.col("record"), F.col("line")))
            .withColumn("match_id", _match_id(F.col("file_name"))))


def good_records(parsed: DataFrame) -> DataFrame:
    """The frame records of the lines that pass all checks."""
    return parsed.where(F.col("reason").isNull()).select(
        "match_id", *[F.col("record")[f.name].alias(f.name) for f in schemas.FRAME_RECORD.fields])


def write_quarantine(parsed: DataFrame, out_dir: str, batch_id: int) -> None:
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")


def process_batch(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Parse one micro-batch and write its three outputs under ``batch_id=<id>``."""
    parsed = parse_batch(batch).persist()
    try:
        good = good_records(parsed)
        for name, table in (("trackable_object", trackable_object_table(good)), ("timeframe", timeframe_table(good))):
            table.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        write_quarantine(parsed, out_dir, batch_id)
    finally:
        parsed.unpersist()


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
          file_glob: str | None = None, files_per_batch: int = 100,
          available_now: bool = True, text_files: bool = False,
          process: Callable[[DataFrame, str, int], None] = process_batch):
    """Start the stream over Parquet files of tracking lines in ``source_dir``.

    With ``text_files`` the folder holds the raw ``*_tracking.txt`` files
    instead, and files with other names are ignored. With ``available_now`` it processes everything present and stops;
    otherwise it keeps polling the folder for new files. A batch takes at most
    ``files_per_batch`` files, and no file is too old to be read. ``process`` is
    given each batch, ``out_dir`` and the batch's id.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", NEVER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if text_files:
        stream = split_lines(reader.option("pathGlobFilter", file_glob or TRACKING_FILES).text(source_dir))
    else:
        stream = reader.schema(schemas.TRACKING_LINES).parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: process(batch, out_dir, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All committed batches of one output table (the batch id column dropped)."""
    schema = {"trackable_object": schemas.TRACKABLE_OBJECT, "timeframe": schemas.TIMEFRAME}.get(name)
    path = f"{out_dir}/{name}"
    if schema is None:
        return spark.read.schema(f"{QUARANTINE_SCHEMA}, batch_id bigint").parquet(path).drop("batch_id")
    return read_path(spark, path, schema)
