"""The ingest manifest: which matches to load, and the raw lines of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_matches(manifest: DataFrame) -> DataFrame:
    """Distinct (match_id, metadata_file, tracking_file): listing twice counts once."""
    return manifest.select("match_id", "metadata_file", "tracking_file").distinct()


def select_matches(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the listed tracking files, tagged with the listed match id.

    File names compare exactly. The manifest side is small metadata; Spark
    broadcasts it when its measured size is under the broadcast threshold
    and otherwise shuffles both sides on the file name.
    """
    listed = manifest.select("match_id", F.col("tracking_file").alias("file_name")).distinct()
    return (lines.join(listed, "file_name", "inner")
            .select("match_id", "file_name", "line_no", "line"))
