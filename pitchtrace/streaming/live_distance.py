"""Distance over five minutes, kept up to date while matches are being tracked.

Each micro-batch of tracking lines adds its observations to a store with a folder per match, and the matches that it
touches are computed anew from the store. So a late line corrects every step and sum it affects, other matches cost
nothing, and the result doesn't depend on how lines fall into batches. An unfinished batch runs again after a restart and
replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtrace import schemas
from pitchtrace.operators.movement import rolling_distance
from pitchtrace.operators.normalize import trackable_object_table
from pitchtrace.sources.tables import read_path
from pitchtrace.streaming import tracking_stream

STORED = T.StructType([*schemas.TRACKABLE_OBJECT.fields, T.StructField("batch_id", T.LongType())])
SUMS = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.StringType()), ("trackable_object", T.LongType()), ("frame", T.LongType()), ("track_id", T.LongType()),
    ("x", T.DoubleType()), ("y", T.DoubleType()), ("sum_distance", T.DoubleType()))])


def process_batch(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store the batch's observations and bad lines, and replace the sums of the matches in it."""
    spark, store = batch.sparkSession, f"{out_dir}/observations"
    parsed = tracking_stream.parse_batch(batch).where(F.col("match_id").isNotNull()).persist()
    try:
        tracking_stream.write_quarantine(parsed, out_dir, batch_id)
        observations = trackable_object_table(tracking_stream.good_records(parsed))
        observations.write.mode("overwrite").partitionBy("match_id").parquet(f"{store}/batch_id={batch_id}")
        touched = [r["match_id"] for r in observations.select("match_id").distinct().collect()]  # the matches being played
    finally:
        parsed.unpersist()
    stored = read_path(spark, store, STORED).where(F.col("match_id").isin(touched))
    (rolling_distance(stored.drop("batch_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("match_id").parquet(f"{out_dir}/rolling_distance"))


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, **options):
    """Follow ``source_dir`` as ``tracking_stream.start`` does, with the same options."""
    return tracking_stream.start(spark, source_dir, out_dir, checkpoint, process=process_batch, **options)


def read_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sums as of the last finished batch."""
    return read_path(spark, f"{out_dir}/rolling_distance", SUMS)
