"""Clock readings, season totals, corrections and stored spread totals on hand-built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from pitchtrace import schemas
from pitchtrace.operators import corrections, readings, season
from pitchtrace.operators.spread import spread_by_window
from pitchtrace.plans import ingest
from pitchtrace.sources import documents as docs_source
from tests.conftest import observations
from tests.test_ingest import BAD_LINES, GOOD_LINES, _lines, _manifest


@pytest.mark.parametrize("chunk", [1, 7, 12_000])
def test_clock_is_the_last_known_reading(spark, chunk):
    seen = observations(spark, "match_id,frame,trackable_object\n" + "\n".join(f"a,{f},1" for f in (3, 5, 5, 6, 40, 41)) + "\nb,9,1\nc,1,1")
    clocks = spark.createDataFrame([("a", 5, "00:01"), ("a", 5, "00:02"), ("a", 5, "00:02"), ("a", 6, None), ("a", 41, "00:09"), ("a", 90, "00:10"),
                                    ("b", 10, "00:03"), ("d", 1, "00:04")], "match_id string, frame long, timestamp string")
    found = readings.observation_clock(seen, clocks, chunk)
    assert found.columns == [*schemas.TRACKABLE_OBJECT.names, "clock", "age_frames"]
    assert sorted((r.match_id, r.frame, r.clock, r.age_frames) for r in found.collect()) == [
        ("a", 3, None, None), ("a", 5, "00:02", 0), ("a", 5, "00:02", 0), ("a", 6, "00:02", 1), ("a", 40, "00:02", 35), ("a", 41, "00:09", 0),
        ("b", 9, None, None), ("c", 1, None, None)]


def _document(match: int | str, season_id: int | str, date: str, *players: str) -> str:
    return f'{{"id":{match},"date_time":"{date}","competition_edition":{{"season":{{"id":{season_id}}}}},"players":[{",".join(players)}]}}'


def test_season_totals(spark):
    documents = [
        _document(1, 7, "2026", '{"id":5,"short_name":"Old","trackable_object":11,"goal":1}', '{"id":5,"short_name":"Old","trackable_object":12,"goal":2}'),
        _document(2, 7, "2027", '{"id":5,"short_name":" New","trackable_object":null,"yellow_card":1}', '{"id":6,"short_name":"Bench"}'),
        _document(3, "null", "2027", '{"id":5,"short_name":"Cup","trackable_object":11}'),
        _document("null", 7, "2028", '{"id":5,"short_name":"Newest","goal":9}', '{"id":8}')]
    parsed = docs_source.parse_documents(spark.createDataFrame([("f", d) for d in documents], schemas.MATCH_DOCUMENTS), docs_source.DOCUMENT)
    seen = observations(spark, """match_id,frame,trackable_object,x,y
        1,1,11,0,0
        1,2,11,3,4
        1,1,12,0,0
        1,2,12,0,2
        3,1,11,0,0""")
    found = {(r.season_id, r.player_id): tuple(r)[2:] for r in season.player_season(seen, parsed).collect()}
    assert found == {(7, 5): ("Newest", 2, 1, 7.0, 5.0, 2, 1, 0), (7, 6): ("Bench", 1, 0, 0.0, None, 0, 0, 0),
                     (None, 5): ("Cup", 1, 1, 0.0, None, 0, 0, 0)}


def test_corrections_are_counted_once_per_observation(spark):
    head = "match_id,frame,track_id,trackable_object,x,y,z\n"
    stored = observations(spark, head + "a,1,1,,0,0,\na,1,2,5,0,0,\na,1,3,5,0,0,\na,1,3,5,0,0,\na,1,4,5,0,0,\na,1,9,5,0,0,\nb,1,1,1,1,1,1")
    new = observations(spark, head + "a,1,1,7,0,0,\na,1,2,6,3,4,\na,1,3,5,0,0,\na,1,4,,,0,\na,1,8,5,0,0,\na,1,8,5,0,0,\nc,1,1,1,1,1,1")
    assert sorted(tuple(r) for r in corrections.correction_report(stored, new).collect()) == [
        ("a", 1, 1, 1, 1, 2, 2, 5.0), ("c", 0, 1, 0, 0, 0, 0, None)]


def test_refresh_recomputes_only_the_listed_matches(spark, scratch_dir):
    stored = observations(spark, "match_id,frame,trackable_object,x,y\n" + "\n".join(f"{m},{f},{o},{o},0" for m in "123" for f in (1, 2000) for o in (1, 4)))
    ingest.store_spread(stored, scratch_dir)
    folder = f"{scratch_dir}/spread_by_window.parquet"
    untouched = {f: os.stat(f"{folder}/match_id=2/{f}").st_mtime_ns for f in os.listdir(f"{folder}/match_id=2")}
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES, "3_tracking.txt": ["  "], "2_tracking.txt": [BAD_LINES["not_json"]]})
    for _ in range(2):
        totals = ingest.refresh_spread(spark, _manifest(spark, ["1", "3"]), lines, scratch_dir)
        assert totals.columns == spread_by_window(stored).columns
        assert sorted((r.match_id, r.window_id, round(r.total_distance, 3)) for r in totals.collect()) == [("1", 0, 3.354), ("2", 0, 3.0), ("2", 1, 3.0)]
    with pytest.raises(PySparkException):
        ingest.refresh_spread(spark, _manifest(spark, ["2"]), lines, scratch_dir)
    assert {f: os.stat(f"{folder}/match_id=2/{f}").st_mtime_ns for f in os.listdir(f"{folder}/match_id=2")} == untouched
