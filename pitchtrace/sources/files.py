"""Raw files as they are delivered: tracking as text with a record a line, match documents as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace import schemas
from pitchtrace.session import stage

TRACKING_FILES = "*_tracking.txt"
SPLIT_LINES = ("file_name", "split_start", "line")


def split_lines(text: DataFrame) -> DataFrame:
    """``file_name, split_start, line`` of text files (a row a line): where the split begins that a line was read in.

    Works on streams as well. Splits are read by different tasks, so no task has to hold a file.
    """
    return text.select(F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from ``split_lines``; lines count from 1 within their file.

    A split's lines keep their order within their task, so a line's number is its place there plus the lines of the
    file's earlier splits, which a table of one row per split supplies. The lines are kept in the shared folder first:
    both steps then see the same splits, even if the cluster grows or shrinks in between.
    """
    kept = stage(lines.select(*SPLIT_LINES).withColumn("row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (kept.groupBy("file_name", "split_start").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
              .select("file_name", "split_start", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return (kept.join(splits, ["file_name", "split_start"])
            .select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line"))


def tracking_lines(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """The numbered lines of the tracking files in ``folder``, as ingest takes them.

    Reads every ``*_tracking.txt``, or only the files in ``names``, all of which must exist. Lines end at a line feed, a
    carriage return or both; all other characters stay.
    """
    if names is None:
        return numbered_lines(split_lines(spark.read.option("pathGlobFilter", TRACKING_FILES).text(folder)))
    if not names:
        return spark.createDataFrame([], schemas.TRACKING_LINES)
    return numbered_lines(split_lines(spark.read.text(_paths(folder, names))))


def match_documents(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """``file_name, document`` of all ``*_metadata.json`` files in ``folder``, or of those in ``names``, as ingest takes them."""
    if names is not None and not names:
        return spark.createDataFrame([], schemas.MATCH_DOCUMENTS)
    reader, path = spark.read, folder if names is None else _paths(folder, names)
    if names is None:
        reader = reader.option("pathGlobFilter", "*_metadata.json")
    files = reader.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("document"))


def _paths(folder: str, names: list[str]) -> list[str]:
    return [f"{folder.rstrip('/')}/{name}" for name in names]
