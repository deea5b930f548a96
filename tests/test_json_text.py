"""Only text that is one JSON object and nothing else is accepted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchtrace.functions.json_text import is_json_object
from pitchtrace.sources import tracking
from tests.test_ingest import GOOD_LINES, _lines

# Deliberately broken lines, made up for the test.
BROKEN = [
    GOOD_LINES[1] + " x", GOOD_LINES[0] + GOOD_LINES[1], GOOD_LINES[0] + "," + GOOD_LINES[1], GOOD_LINES[0] + "] x",
    GOOD_LINES[0] + '],"list":[' + GOOD_LINES[0], GOOD_LINES[0].replace('"', "'"),
    GOOD_LINES[1].replace('"y":0', '"y":NaN'), f"[{GOOD_LINES[0]}]", "null", "5", GOOD_LINES[0][:-1],
]


@pytest.mark.parametrize("line", BROKEN)
def test_broken_lines_are_not_json(spark, line):
    rejected = tracking.line_rejections(_lines(spark, {"1_tracking.txt": [line, GOOD_LINES[1]]})).collect()
    assert [(r["line_no"], r["reason"]) for r in rejected] == [(1, "not_json")]


def test_objects(spark):
    texts = spark.createDataFrame([(t,) for t in [*BROKEN, None, "", *GOOD_LINES, ' {"a": [1, {}]}\n']], "text string")
    found = [r[0] for r in texts.select(is_json_object(F.col("text"))).collect()]
    assert found == [False] * (len(BROKEN) + 2) + [True] * 3
