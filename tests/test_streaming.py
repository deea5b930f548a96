"""The continuous ingest survives a restart without losing or repeating lines."""

from __future__ import annotations

import os

from pitchtrace import schemas
from pitchtrace.operators.movement import rolling_distance
from pitchtrace.streaming import live_distance, tracking_stream
from tests.conftest import observations
from tests.test_ingest import BAD_LINES, GOOD_LINES


def _drop_file(spark, folder: str, name: str, lines: list[str]) -> None:
    rows = [(f"{name}_tracking.txt", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, schemas.TRACKING_LINES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    os.makedirs(landing)
    _drop_file(spark, landing, "1", GOOD_LINES + [BAD_LINES["not_json"]])
    tracking_stream.start(spark, f"{landing}/*", out, checkpoint).awaitTermination()
    assert tracking_stream.read_stream_output(spark, out, "trackable_object").count() == 2

    tracking_stream.start(spark, f"{landing}/*", out, checkpoint).awaitTermination()
    assert tracking_stream.read_stream_output(spark, out, "trackable_object").count() == 2

    _drop_file(spark, landing, "2", GOOD_LINES + GOOD_LINES[1:])
    tracking_stream.start(spark, f"{landing}/*", out, checkpoint).awaitTermination()
    obs = tracking_stream.read_stream_output(spark, out, "trackable_object")
    assert sorted((r["match_id"], r["track_id"]) for r in obs.collect()) == [
        ("1", 1), ("1", 3), ("2", 1), ("2", 1), ("2", 3), ("2", 3)]
    quarantine = tracking_stream.read_stream_output(spark, out, "quarantine").collect()
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in quarantine] == [("1_tracking.txt", 3, "not_json")]
    assert tracking_stream.read_stream_output(spark, out, "timeframe").count() == 5


def test_live_sums_follow_late_lines(spark, scratch_dir):
    """Lines of one match arrive late and in two batches; a second match and a file of another name change nothing."""
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "out", "checkpoint"))
    os.makedirs(landing)

    def line(frame: int, x: float) -> str:
        return GOOD_LINES[1].replace('"frame":1', f'"frame":{frame}').replace('"x":0', f'"x":{x}')

    def sums() -> list[tuple]:
        return sorted(tuple(r) for r in live_distance.read_sums(spark, out).collect())

    def expected(text: str) -> list[tuple]:
        return sorted(tuple(r) for r in rolling_distance(observations(spark, "match_id,frame,track_id,trackable_object,x,y\n" + text)).collect())

    _drop_file(spark, landing, "1", [line(10, 0), line(4000, 9), BAD_LINES["null_data"]])
    _drop_file(spark, landing, "2", [line(1, 1)])
    live_distance.start(spark, f"{landing}/*", out, checkpoint).awaitTermination()
    assert sums() == expected("1,10,1,11,0,0\n1,4000,1,11,9,0\n2,1,1,11,1,0")
    late = [("1_tracking.txt", 1, line(20, 5)), ("1_tracking.txt", 2, line(20, 5)), ("notes.txt", 1, line(30, 5))]
    spark.createDataFrame(late, schemas.TRACKING_LINES).write.parquet(f"{landing}/late")
    for _ in range(2):  # the second start finds nothing new
        live_distance.start(spark, f"{landing}/*", out, checkpoint, files_per_batch=1).awaitTermination()
    assert sums() == expected("1,10,1,11,0,0\n1,20,1,11,5,0\n1,20,1,11,5,0\n1,4000,1,11,9,0\n2,1,1,11,1,0")
    bad = tracking_stream.read_stream_output(spark, out, "quarantine").collect()
    assert [(r["file_name"], r["line_no"]) for r in bad] == [("1_tracking.txt", 3)]
