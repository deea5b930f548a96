"""Ingest and stream straight from raw files on disk."""

from __future__ import annotations

import json
import os
import time
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pitchtrace.plans import ingest
from pitchtrace.sources import files
from pitchtrace.streaming import tracking_stream
from tests.test_ingest import BAD_LINES, GOOD_LINES, _manifest


def test_ingest_from_files_on_disk(spark, scratch_dir):
    Path(scratch_dir, "1_tracking.txt").write_text("\n".join([*GOOD_LINES, ""]))
    Path(scratch_dir, "1_metadata.json").write_text(json.dumps({"id": 1, "home_team_score": 1.5}, indent=1))
    lines = files.tracking_lines(spark, scratch_dir)
    assert [(r["file_name"], r["line_no"]) for r in lines.orderBy("line_no").collect()] == [
        ("1_tracking.txt", n) for n in (1, 2)]
    shapes = ingest.ingest_matches(spark, _manifest(spark, ["1"]), lines, files.match_documents(spark, scratch_dir),
                                   f"{scratch_dir}/tables").collect()
    assert len(shapes) == 8
    assert spark.read.parquet(f"{scratch_dir}/tables/trackable_object.parquet").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/tables/matches.parquet").first()["home_team_score"] == 1.5


def test_stream_reads_raw_files_of_any_age(spark, scratch_dir):
    landing = Path(scratch_dir, "landing")
    landing.mkdir()
    for name, days in (("1", 40), ("2", 0)):
        file = landing / f"{name}_tracking.txt"
        file.write_text("\n".join(GOOD_LINES))
        os.utime(file, (time.time() - days * 86400,) * 2)
    for _ in range(2):  # the second start finds nothing new
        tracking_stream.start(spark, str(landing), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", files_per_batch=1,
                              text_files=True).awaitTermination()
    found = tracking_stream.read_stream_output(spark, f"{scratch_dir}/out", "timeframe")
    assert sorted(r["match_id"] for r in found.collect()) == ["1", "1", "2", "2"]


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, scratch_dir):
    """Files much larger than a split, with blank lines, all three line ends and white space that has to stay."""
    pick = random.Random(1)
    texts = {f"{i}_tracking.txt": "".join(pick.choice(["", " ", "é\t{", "x" * 300, ' {"a": 1} ']) + pick.choice(["\n", "\r", "\r\n"])
                                         for _ in range(n)) for i, n in ((1, 4000), (2, 1), (3, 900))}
    for name, text in {**texts, "4_tracking.txt": "", "notes.txt": "other"}.items():
        Path(scratch_dir, name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = files.tracking_lines(spark, scratch_dir)
        assert read.rdd.getNumPartitions() > 10
        found = sorted(tuple(r) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(name, i + 1, line) for name, text in texts.items() for i, line in enumerate(re.split("\r\n|\r|\n", text)[:-1])]


def test_only_listed_files_are_opened(spark, scratch_dir):
    for name in ("1", "2"):
        Path(scratch_dir, f"{name}_metadata.json").write_text(json.dumps({"id": int(name)}))
    Path(scratch_dir, "1_tracking.txt").write_text("\n".join(GOOD_LINES))
    Path(scratch_dir, "2_tracking.txt").write_text(BAD_LINES["not_json"])
    out = f"{scratch_dir}/tables"
    found = ingest.ingest_raw_files(spark, _manifest(spark, ["1", "1"]), scratch_dir, scratch_dir, out)
    assert [r["match_id"] for r in found.collect()] == ["1", "1"]
    for broken in (["1", "2"], ["1", "3"]):  # a broken line, a missing file
        with pytest.raises(PySparkException):
            ingest.ingest_raw_files(spark, _manifest(spark, broken), scratch_dir, scratch_dir, f"{out}-{broken[1]}")
        assert not Path(f"{out}-{broken[1]}").exists()


def test_stream_ignores_other_names_and_keeps_bad_lines(spark, scratch_dir):
    landing = Path(scratch_dir, "landing")
    landing.mkdir()
    (landing / "1_tracking.txt").write_text("\n".join([GOOD_LINES[1], "", BAD_LINES["null_data"]]))
    (landing / "1_tracking.txt.bak").write_text(GOOD_LINES[1])
    (landing / "other.txt").write_text(GOOD_LINES[1])
    tracking_stream.start(spark, str(landing), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", text_files=True).awaitTermination()
    assert tracking_stream.read_stream_output(spark, f"{scratch_dir}/out", "trackable_object").count() == 2
    assert [tuple(r) for r in tracking_stream.read_stream_output(spark, f"{scratch_dir}/out", "quarantine").collect()] == [
        ("1_tracking.txt", 3, "null_data", BAD_LINES["null_data"])]
