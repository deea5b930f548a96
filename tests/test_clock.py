"""The match clock as elapsed time: cutting, shifting and invalid forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchtrace.functions.clock import normalize_clock, shift_clock

CASES = [
    # timestamp, cut to seconds, +120 s, cut +300 s
    ("00:47:12.35", "00:47:12.00", "00:49:12.35", "00:52:12.00"),
    ("01:02:03.99", "01:02:03.00", "01:04:03.99", "01:07:03.00"),
    ("23:58:30.50", "23:58:30.00", "24:00:30.50", "24:03:30.00"),
    ("123:00:00.01", "123:00:00.00", "123:02:00.01", "123:05:00.00"),
    ("1234567890123:59:00.00", "1234567890123:59:00.00", "1234567890124:01:00.00", "1234567890124:04:00.00"),
    ("8" + "9" * 39 + ":58:00.07", "8" + "9" * 39 + ":58:00.00", "9" + "0" * 39 + ":00:00.07", "9" + "0" * 39 + ":03:00.00"),
    ("99:59:59.99", "99:59:59.00", "100:01:59.99", "100:04:59.00"),
    ("00:45:00.00", "00:45:00.00", "00:47:00.00", "00:50:00.00"),
    (None, None, None, None),
    ("0:00:00.00", None, None, None),
    ("00:60:00.00", None, None, None),
    ("00:00:61.00", None, None, None),
    ("00:00:00.0", None, None, None),
    ("00:00:00", None, None, None),
    ("garbage", None, None, None),
    (" 00:00:01.00", None, None, None),
    ("00:00:01.50\n", None, None, None),
    ("", None, None, None),
]


@pytest.mark.parametrize("timestamp,cut,plus_120,plus_300", CASES)
def test_clock(spark, timestamp, cut, plus_120, plus_300):
    df = spark.createDataFrame([(timestamp,)], "timestamp string")
    row = df.select(normalize_clock(F.col("timestamp")).alias("cut"),
                    shift_clock(F.col("timestamp"), 120).alias("p120"),
                    shift_clock(F.col("timestamp"), 300, truncate=True).alias("p300")).collect()[0]
    assert (row["cut"], row["p120"], row["p300"]) == (cut, plus_120, plus_300)
