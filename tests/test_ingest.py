"""Raw tracking lines and match documents into flat tables, including the rejected forms."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from pitchtrace import schemas
from pitchtrace.operators import metadata, normalize
from pitchtrace.plans import ingest
from pitchtrace.sources import documents as docs_source
from pitchtrace.sources import tracking
from pitchtrace.sources.manifest import select_matches

GOOD_LINES = [
    '{"frame":0,"timestamp":null,"period":null,"possession":{"group":null,"trackable_object":null},'
    '"image_corners_projection":[],"data":[]}',
    '{"frame":1,"timestamp":"00:00:00.10","period":1,"possession":{"group":"home team","trackable_object":11},'
    '"image_corners_projection":[1,2,3,4,5,6,7,8],"data":[{"track_id":1,"trackable_object":11,"x":0,"y":0},'
    '{"track_id":3,"trackable_object":55,"x":3,"y":-1.5,"z":0.5}]}',
]


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TRACKING_LINES)


def _manifest(spark, ids):
    return spark.createDataFrame([(m, f"{m}_metadata.json", f"{m}_tracking.txt") for m in ids],
                                 schemas.MATCH_MANIFEST)


def test_records_flatten_to_both_tables(spark):
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES + ["   "]})
    records = tracking.validated_scan(select_matches(_manifest(spark, ["1", "1"]), lines))
    obs = [tuple(r) for r in normalize.trackable_object_table(records).orderBy("track_id").collect()]
    assert obs == [(1, "1", 1, 11, 0.0, 0.0, None), (1, "1", 3, 55, 3.0, -1.5, 0.5)]
    frames = [tuple(r) for r in normalize.timeframe_table(records).orderBy("frame").collect()]
    assert frames == [
        (0, "1", None, None, None, None) + (None,) * 8,
        (1, "1", "00:00:00.10", 1, "home team", 11, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0),
    ]


def test_nine_corners_keep_the_first_eight(spark):
    line = GOOD_LINES[1].replace("[1,2,3,4,5,6,7,8]", "[1,2,3,4,5,6,7,8,9]")
    records = tracking.validated_scan(select_matches(_manifest(spark, ["1"]), _lines(spark, {"1_tracking.txt": [line]})))
    row = normalize.image_corners(records).collect()[0]
    assert [row[c] for c in "abcdefgh"] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]


# Deliberately broken lines, made up for the test.
BAD_LINES = {
    "not_json": '{"frame":7,"timestamp":"00:00:00.70","possession":{"gro',
    "null_possession": GOOD_LINES[0].replace('"possession":{"group":null,"trackable_object":null}', '"possession":null'),
    "corner_count": GOOD_LINES[1].replace("[1,2,3,4,5,6,7,8]", "[1,2,3]"),
    "null_frame": GOOD_LINES[0].replace('"frame":0', '"frame":null'),
    "null_corners": GOOD_LINES[0].replace('"image_corners_projection":[],', ''),
    "null_data": GOOD_LINES[0].replace(',"data":[]', ''),
}


def test_validation_names_the_first_failing_check(spark):
    lines = _lines(spark, {"9_tracking.txt": GOOD_LINES + list(BAD_LINES.values()) + ["", "\t "]})
    found = {r["line_no"]: r["reason"] for r in tracking.line_rejections(lines).collect()}
    assert found == {i + 3: reason for i, reason in enumerate(BAD_LINES)}


# Fields of made-up lines whose values do not fit them, and others whose values do.
MISFITS = ['"frame":1.5', '"frame":"1"', '"frame":"1.0"', '"frame":1e30', '"frame":99999999999999999999', '"period":true',
           '"timestamp":5', '"timestamp":{"a":"b"}', '"possession":[]', '"possession":{"group":7}', '"possession":{"trackable_object":1.2}',
           '"image_corners_projection":{}', '"image_corners_projection":["1"]', '"data":{}', '"data":[null]', '"data":[5]',
           '"data":[{"x":"1"}]', '"data":[{"track_id":2.5}]', '"data":[{"track_id":1.0},{"trackable_object":"a"}]']
FITTING = ['"frame":1.0', '"frame":1e0', '"period":2.00', '"timestamp":null', '"possession":{"group":null,"trackable_object":3.0}',
           '"data":[{"track_id":9007199254740993.0,"trackable_object":1e1,"x":null,"y":2}]', '"other":[null,{"frame":"x"}]',
           '"image_corners_projection":[1,2.5,3,4,5,6,7,null]']


def _with_field(field: str) -> str:
    """A good line with one field replaced or added."""
    fields = {"frame": '"frame":1', "possession": '"possession":{}', "image_corners_projection": '"image_corners_projection":[]', "data": '"data":[]'}
    return "{" + ",".join({**fields, field.split('"')[1]: field}.values()) + "}"


def test_values_must_fit_their_fields(spark):
    lines = _lines(spark, {"1_tracking.txt": [_with_field(f) for f in [*MISFITS, *FITTING]]})
    found = {r["line_no"]: r["reason"] for r in tracking.line_rejections(lines).collect()}
    assert found == {i + 1: "bad_type" for i in range(len(MISFITS))}


def test_whole_numbers_with_a_fraction_are_read_exactly(spark):
    lines = _lines(spark, {"1_tracking.txt": [_with_field(f) for f in FITTING]})
    records = tracking.validated_scan(select_matches(_manifest(spark, ["1"]), lines))
    assert {r["frame"] for r in records.collect()} == {1}
    assert [tuple(r) for r in normalize.trackable_object_table(records).collect()] == [(1, "1", 9007199254740993, 10, None, 2.0, None)]


@pytest.mark.parametrize("reason", sorted(BAD_LINES))
def test_ingest_fails_and_writes_nothing(spark, scratch_dir, reason):
    manifest = _manifest(spark, ["1"])
    good = _lines(spark, {"1_tracking.txt": GOOD_LINES})
    ingest.ingest_tracking(spark, manifest, good, scratch_dir)
    before = ingest.read_output(spark, scratch_dir, "trackable_object").count()
    bad = _lines(spark, {"1_tracking.txt": [GOOD_LINES[1], BAD_LINES[reason]]})
    with pytest.raises(PySparkException):
        ingest.ingest_tracking(spark, manifest, bad, scratch_dir)
    assert ingest.read_output(spark, scratch_dir, "trackable_object").count() == before


def test_unlisted_broken_files_are_ignored(spark, scratch_dir):
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES, "2_tracking.txt": [BAD_LINES["not_json"]]})
    shapes = {r["table_name"]: (r["n_rows"], r["n_cols"]) for r in
              ingest.ingest_tracking(spark, _manifest(spark, ["1"]), lines, scratch_dir).collect()}
    assert shapes == {"trackable_object": (2, 7), "timeframe": (2, 14)}
    again = {r["table_name"]: (r["n_rows"], r["n_cols"]) for r in
             ingest.ingest_tracking(spark, _manifest(spark, ["1"]), lines, scratch_dir).collect()}
    assert again == shapes


def test_new_matches_replace_whole_matches(spark, scratch_dir):
    existing = spark.createDataFrame([(5, "1", 1, 11, 9.0, 9.0, None), (5, "2", 1, 11, 1.0, 1.0, None),
                                      (5, "2", 1, 11, 1.0, 1.0, None)], schemas.TRACKABLE_OBJECT)
    frames = spark.createDataFrame([(5, "1") + (None,) * 12, (5, "2") + (None,) * 12], schemas.TIMEFRAME)
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES, "3_tracking.txt": []})
    result = ingest.ingest_new_matches(spark, _manifest(spark, ["1", "3"]), lines, existing, frames, scratch_dir)
    rows = sorted(tuple(r) for r in result.select("match_id", "frame", "x").collect())
    assert rows == [("1", 1, 0.0), ("1", 1, 3.0), ("2", 5, 1.0), ("2", 5, 1.0)]
    kept_frames = sorted((r["match_id"], r["frame"]) for r in
                         ingest.read_output(spark, scratch_dir, "timeframe").collect())
    assert kept_frames == [("1", 0), ("1", 1), ("2", 5)]


# Invented match documents.
DOC_1 = {
    "id": 1,
    "stadium": {"id": 7, "name": "North Ground", "capacity": 35000},
    "home_team": {"id": 100, "name": "Reds"},
    "away_team": {"id": 200, "name": "Bleus", "acronym": "BLE"},
    "home_team_coach": {"id": 31, "first_name": "Coach", "last_name": "A"},
    "away_team_coach": {"id": 32, "first_name": " Coach ", "last_name": "É"},
    "competition_edition": {"id": 5, "competition": {"id": 9, "name": "League"}},
    "home_team_kit": {"colour": "red"},
    "players": [
        {"id": 1, "trackable_object": 11, "team_id": 100, "role": {"name": "Forward"}, "match_id": 99},
        {"id": 2, "trackable_object": 12, "team_id": 200, "role": {"name": "Keeper"}},
    ],
}


def _documents(spark, docs):
    rows = [(f"{d['id']}_metadata.json", json.dumps(d, indent=2, ensure_ascii=False)) for d in docs]
    return spark.createDataFrame(rows, schemas.MATCH_DOCUMENTS)


def test_documents_split_into_six_tables(spark):
    doc_2 = dict(DOC_1, id=2, away_team_coach=None, stadium=dict(DOC_1["stadium"], capacity="35,000"))
    documents = _documents(spark, [DOC_1, doc_2])
    schema = docs_source.document_schema(documents)
    parsed = docs_source.parse_documents(documents, schema)
    matches = metadata.matches_table(parsed, schema)
    assert "competition_edition_competition_name" in matches.columns
    assert "home_team_kit_colour" in matches.columns
    assert not [c for c in matches.columns if c.startswith("players")]
    assert sorted(r["stadium_capacity"] for r in matches.collect()) == ["35,000", "35000"]
    teams = metadata.teams_table(parsed, schema)
    assert teams.columns == ["id", "name", "short_name", "acronym"]
    assert sorted((r["id"], r["acronym"]) for r in teams.collect()) == [(100, None), (100, None), (200, "BLE"), (200, "BLE")]
    coaches = metadata.coaches_table(parsed, schema).collect()
    assert len(coaches) == 3 and " Coach " in {r["first_name"] for r in coaches}
    assert "É" in {r["last_name"] for r in coaches}
    competition = metadata.competition_table(parsed, schema).collect()
    assert [r["id"] for r in competition] == [9, 9]
    players = metadata.players_table(parsed, schema)
    assert players.columns[-1] == "match_id" and players.columns.count("match_id") == 1
    assert "role_name" in players.columns
    assert sorted((r["match_id"], r["id"]) for r in players.collect()) == [("1", 1), ("1", 2), ("2", 1), ("2", 2)]


def test_missing_document_fails_metadata_ingest(spark, scratch_dir):
    with pytest.raises(PySparkException):
        ingest.ingest_metadata(spark, _manifest(spark, ["1", "4"]), _documents(spark, [DOC_1]), scratch_dir)


def test_document_that_is_not_an_object_fails_metadata_ingest(spark, scratch_dir):
    # A made-up document that is a JSON array instead of an object.
    documents = spark.createDataFrame([("1_metadata.json", json.dumps([DOC_1]))], schemas.MATCH_DOCUMENTS)
    with pytest.raises(PySparkException):
        ingest.ingest_metadata(spark, _manifest(spark, ["1"]), documents, scratch_dir)


def test_listed_documents_only_and_never_deduplicated(spark, scratch_dir):
    doc_2 = dict(DOC_1, id=2)
    doc_3 = dict(DOC_1, id=3)
    shapes = {r["table_name"]: r["n_rows"] for r in ingest.ingest_metadata(
        spark, _manifest(spark, ["1", "2", "2"]), _documents(spark, [DOC_1, doc_2, doc_3]), scratch_dir).collect()}
    assert shapes == {"matches": 2, "stadiums": 2, "teams": 4, "coaches": 4, "competition": 2, "players": 4}


def test_frame_and_corner_tables_fail_only_on_their_own_checks(spark):
    lines = _lines(spark, {"1_tracking.txt": [GOOD_LINES[1], BAD_LINES["null_frame"], BAD_LINES["null_data"]]})
    selected = select_matches(_manifest(spark, ["1"]), lines)
    frames = normalize.timeframe_table(tracking.validated_scan(selected, tracking.FRAME_CHECKS))
    assert sorted(r["frame"] for r in frames.collect() if r["frame"] is not None) == [0, 1]
    assert frames.count() == 3
    no_possession = _lines(spark, {"1_tracking.txt": [BAD_LINES["null_possession"]]})
    corners = normalize.image_corners(tracking.validated_scan(select_matches(_manifest(spark, ["1"]), no_possession),
                                                              tracking.CORNER_CHECKS))
    assert corners.count() == 1
    with pytest.raises(PySparkException):
        normalize.timeframe_table(tracking.validated_scan(
            select_matches(_manifest(spark, ["1"]), no_possession), tracking.FRAME_CHECKS)).collect()


def test_ingest_logs_every_table_shape(spark, scratch_dir, caplog):
    import logging
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES})
    with caplog.at_level(logging.INFO, logger="pitchtrace.ingest"):
        ingest.ingest_matches(spark, _manifest(spark, ["1"]), lines, _documents(spark, [DOC_1]), scratch_dir)
    logged = [r.getMessage() for r in caplog.records if r.name == "pitchtrace.ingest"]
    assert "trackable_object shape: (2, 7)" in logged and "timeframe shape: (2, 14)" in logged
    assert len(logged) == 8


def test_in_place_replacement_touches_only_listed_matches(spark, scratch_dir):
    import os
    existing = spark.createDataFrame([(5, "1", 1, 11, 9.0, 9.0, None), (5, "2", 1, 11, 1.0, 1.0, None)],
                                     schemas.TRACKABLE_OBJECT)
    ingest.write_table(existing, scratch_dir, "trackable_object", by_match=True)
    untouched = sorted(os.listdir(f"{scratch_dir}/trackable_object.parquet/match_id=2"))
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES})
    result = ingest.replace_matches_in_place(spark, _manifest(spark, ["1"]), lines, scratch_dir)
    rows = sorted(tuple(r) for r in result.select("match_id", "frame", "x").collect())
    assert rows == [("1", 1, 0.0), ("1", 1, 3.0), ("2", 5, 1.0)]
    assert sorted(os.listdir(f"{scratch_dir}/trackable_object.parquet/match_id=2")) == untouched


def test_in_place_replacement_empties_a_match_without_new_rows(spark, scratch_dir):
    existing = spark.createDataFrame([(5, m, 1, 11, 9.0, 9.0, None) for m in ("1", "2", "3")], schemas.TRACKABLE_OBJECT)
    ingest.write_table(existing, scratch_dir, "trackable_object", by_match=True)
    lines = _lines(spark, {"1_tracking.txt": GOOD_LINES, "2_tracking.txt": ["", "  "]})
    for _ in range(2):
        result = ingest.replace_matches_in_place(spark, _manifest(spark, ["1", "2", "4"]), lines, scratch_dir)
        assert sorted(r["match_id"] for r in result.collect()) == ["1", "1", "3"]
