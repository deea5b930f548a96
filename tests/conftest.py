"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from pitchtrace import schemas


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitchtrace-tests-")
    session = (SparkSession.builder.master("local[4]").appName("pitchtrace-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("pitchtrace.output.dir", f"{scratch}/output")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="pitchtrace-case-")


def _value(text: str, dtype: T.DataType):
    if text == "":
        return None
    if isinstance(dtype, T.LongType):
        return int(text)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    return text


def csv_frame(spark, text: str, schema: T.StructType):
    """A DataFrame from CSV lines (header first); an empty field is null; absent columns are null."""
    lines = [ln.strip() for ln in text.strip().splitlines() if ln.strip()]
    header = lines[0].split(",")
    rows = []
    for ln in lines[1:]:
        cells = dict(zip(header, ln.split(",")))
        rows.append(tuple(_value(cells.get(f.name, ""), f.dataType) for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def observations(spark, text: str):
    """Observation rows from CSV; track_id defaults to trackable_object."""
    df = csv_frame(spark, text, schemas.TRACKABLE_OBJECT)
    from pyspark.sql import functions as F
    return df.withColumn("track_id", F.coalesce("track_id", "trackable_object", F.lit(0)))


def frames(spark, text: str):
    return csv_frame(spark, text, schemas.TIMEFRAME)
