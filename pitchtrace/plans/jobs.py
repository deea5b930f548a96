"""One job per report, each taking a session and the folder holding the input tables.

The folder holds one Parquet table per name: trackable_object, timeframe,
tracking_lines, match_documents and match_manifest. Jobs that write tables
put them under ``pitchtrace.output.dir`` (or the shared checkpoint folder),
in a folder named for the job and its input, replacing earlier output.
"""

from __future__ import annotations

import hashlib
from importlib import resources
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.operators import frames as frame_ops
from pitchtrace.operators import (control, corrections, intensity, metadata, movement, normalize, passing, possession, quality, readings, runs, season,
                                  spread, teams, tracks)
from pitchtrace.plans import ingest
from pitchtrace.session import output_dir, stage
from pitchtrace.sources import documents as docs_source
from pitchtrace.sources import frame_store, tracking
from pitchtrace.sources.manifest import select_matches as lines_of_listed
from pitchtrace.sources.tables import read_table
from pitchtrace.streaming import live_distance, tracking_stream


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_dir(spark, f"{job}/{tag}")


def _listed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame records of the listed files; fails on a line that is not a JSON object."""
    selected = lines_of_listed(_t(spark, tables_dir, "match_manifest"), _t(spark, tables_dir, "tracking_lines"))
    return tracking.tracking_scan(selected, strict=True)


def _raw_tracking(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Observations and frame rows straight from the listed raw files, parsed once.

    The parsed records are kept in the shared folder, which both cuts the
    lineage and lets the two tables share one JSON parse.
    """
    records = stage(_listed_records(spark, tables_dir))
    return normalize.trackable_object_table(records), normalize.timeframe_table(records)


def _documents(spark: SparkSession, tables_dir: str):
    documents = _t(spark, tables_dir, "match_documents")
    schema = docs_source.document_schema(documents)
    return docs_source.parse_documents(documents, schema), schema


# Ingest ---------------------------------------------------------------------------------------

def ingest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed matches into eight flat tables; one row per table with its shape."""
    return ingest.ingest_matches(spark, _t(spark, tables_dir, "match_manifest"),
                                 _t(spark, tables_dir, "tracking_lines"),
                                 _t(spark, tables_dir, "match_documents"),
                                 _out(spark, "ingest_matches", tables_dir))


def ingest_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed tracking files into the observation and frame tables; their shapes."""
    return ingest.ingest_tracking(spark, _t(spark, tables_dir, "match_manifest"),
                                  _t(spark, tables_dir, "tracking_lines"),
                                  _out(spark, "ingest_tracking", tables_dir))


def ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed match documents into six metadata tables; their shapes."""
    return ingest.ingest_metadata(spark, _t(spark, tables_dir, "match_manifest"),
                                  _t(spark, tables_dir, "match_documents"),
                                  _out(spark, "ingest_metadata", tables_dir))


def ingest_new_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing tracking tables with the listed matches replaced by their new files."""
    return ingest.ingest_new_matches(spark, _t(spark, tables_dir, "match_manifest"),
                                     _t(spark, tables_dir, "tracking_lines"),
                                     _t(spark, tables_dir, "trackable_object"),
                                     _t(spark, tables_dir, "timeframe"),
                                     _out(spark, "ingest_new_matches", tables_dir))


def tracking_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tracking-lines table through the continuous ingest; the observations it appended."""
    out = _out(spark, "tracking_stream_ingest", tables_dir)
    # The pattern matches the table whether it is one file or a folder of them.
    query = tracking_stream.start(spark, f"{tables_dir.rstrip('/')}/tracking_lines.parque[t]",
                                  f"{out}/tables", f"{out}/checkpoint")
    query.awaitTermination()
    return tracking_stream.read_stream_output(spark, f"{out}/tables", "trackable_object")


def live_five_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tracking-lines table and keep every player's distance over five minutes up to date."""
    out = _out(spark, "live_five_minutes", tables_dir)
    live_distance.start(spark, f"{tables_dir.rstrip('/')}/tracking_lines.parque[t]", f"{out}/tables", f"{out}/checkpoint").awaitTermination()
    return live_distance.read_sums(spark, f"{out}/tables")


def tracking_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected raw tracking line with its reason, written to a quarantine table."""
    out = _out(spark, "tracking_line_validation", tables_dir)
    rejected = tracking.line_rejections(_t(spark, tables_dir, "tracking_lines"))
    ingest.write_table(rejected, out, "quarantine")
    return spark.read.parquet(ingest.table_path(out, "quarantine"))


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tracking tables written one folder per match and read back."""
    return ingest.parquet_roundtrip(spark, _t(spark, tables_dir, "trackable_object"),
                                    _t(spark, tables_dir, "timeframe"),
                                    _out(spark, "parquet_roundtrip", tables_dir))


# Raw sources -----------------------------------------------------------------------------------

def select_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the listed tracking files, tagged with their match id."""
    return lines_of_listed(_t(spark, tables_dir, "match_manifest"), _t(spark, tables_dir, "tracking_lines"))


def tracking_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested frame records of the listed tracking files."""
    return _listed_records(spark, tables_dir)


def metadata_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match document as one nested row."""
    return docs_source.metadata_scan(_t(spark, tables_dir, "match_documents"))


def trackable_object_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat observations of the listed raw files."""
    return normalize.trackable_object_table(_listed_records(spark, tables_dir))


def timeframe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat frame rows of the listed raw files; fails on a line without possession or corners."""
    selected = lines_of_listed(_t(spark, tables_dir, "match_manifest"), _t(spark, tables_dir, "tracking_lines"))
    return normalize.timeframe_table(tracking.validated_scan(selected, tracking.FRAME_CHECKS))


def image_corners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera corner values a..h of the listed raw records; fails on a missing or short corner list."""
    selected = lines_of_listed(_t(spark, tables_dir, "match_manifest"), _t(spark, tables_dir, "tracking_lines"))
    return normalize.image_corners(tracking.validated_scan(selected, tracking.CORNER_CHECKS))


def union_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing observations plus those of the listed raw files, aligned by name."""
    fresh = normalize.trackable_object_table(_listed_records(spark, tables_dir))
    return normalize.union_observations(_t(spark, tables_dir, "trackable_object"), fresh)


# Metadata --------------------------------------------------------------------------------------

def matches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match document flattened into one wide row, players left out."""
    parsed, schema = _documents(spark, tables_dir)
    return metadata.matches_table(parsed, schema)


def stadiums_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stadium object of each match document."""
    parsed, schema = _documents(spark, tables_dir)
    return metadata.stadiums_table(parsed, schema)


def teams_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home and away team objects of each match document."""
    parsed, schema = _documents(spark, tables_dir)
    return metadata.teams_table(parsed, schema)


def coaches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home and away coach objects of each match document."""
    parsed, schema = _documents(spark, tables_dir)
    return metadata.coaches_table(parsed, schema)


def competition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The competition object inside each document's competition edition."""
    parsed, schema = _documents(spark, tables_dir)
    return metadata.competition_table(parsed, schema)


def players_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player per match document, tagged with the match id."""
    parsed, schema = _documents(spark, tables_dir)
    return metadata.players_table(parsed, schema)


# Quality and inspection ------------------------------------------------------------------------

def duplicate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame keys with two or more frame records, and how many of them differ."""
    return quality.duplicate_frames(_t(spark, tables_dir, "timeframe"))


def observation_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects observed more than once in one frame of a match."""
    return quality.observation_clashes(_t(spark, tables_dir, "trackable_object"))


def tracking_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, how much of it the tracker captured: frames, frames with objects, observations."""
    return quality.tracking_coverage(_t(spark, tables_dir, "trackable_object"), _t(spark, tables_dir, "timeframe"))


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the tracking and raw input tables."""
    names = ("trackable_object", "timeframe", "tracking_lines", "match_documents", "match_manifest")
    return quality.table_shapes({n: _t(spark, tables_dir, n) for n in names})


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 30 observations in a fixed total order."""
    return quality.table_preview(_t(spark, tables_dir, "trackable_object"))


def possession_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive frame records held by the same team, per match."""
    return possession.possession_spells(_t(spark, tables_dir, "timeframe"))


def clock_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's clock cut to whole seconds."""
    return frame_ops.clock_normalize(_t(spark, tables_dir, "timeframe"))


def clock_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's clock plus 120 s, and cut to whole seconds plus 300 s."""
    return frame_ops.clock_shift(_t(spark, tables_dir, "timeframe"))


def observations_with_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations left-joined with their frame records."""
    return frame_ops.observations_with_frame(_t(spark, tables_dir, "trackable_object"),
                                             _t(spark, tables_dir, "timeframe"))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without repeats, unknown players named by their track, one position per object and frame."""
    return quality.clean_observations(_t(spark, tables_dir, "trackable_object"))


# Teams -----------------------------------------------------------------------------------------

def _declared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_source.parse_documents(_t(spark, tables_dir, "match_documents"), docs_source.DOCUMENT)


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and side: team, goals, possession and distance covered."""
    return teams.match_report(_declared_documents(spark, tables_dir), _t(spark, tables_dir, "timeframe"),
                              _t(spark, tables_dir, "trackable_object"))


def team_compactness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, two-minute bucket and team: mean distance of the players from their centroid."""
    return teams.team_compactness(_t(spark, tables_dir, "trackable_object"), _declared_documents(spark, tables_dir))


def ball_carrier_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and player: distance of the nearest opponent while the player had the ball."""
    return teams.ball_carrier_pressure(_t(spark, tables_dir, "timeframe"), _t(spark, tables_dir, "trackable_object"),
                                       _declared_documents(spark, tables_dir))


def player_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and player: seconds spent in each 5 by 5 metre square."""
    return teams.player_heatmap(_t(spark, tables_dir, "trackable_object"))


def passing_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team: passes from each player to each team-mate."""
    return passing.passing_network(_t(spark, tables_dir, "timeframe"))


# Movement --------------------------------------------------------------------------------------

def player_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without a height value."""
    return movement.player_observations(_t(spark, tables_dir, "trackable_object"))


def step_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player row, the distance from the previous row of its trajectory."""
    return movement.step_distance(_t(spark, tables_dir, "trackable_object"))


def rolling_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player row, the distance covered in the following 3000 frames."""
    return movement.rolling_distance(_t(spark, tables_dir, "trackable_object"))


def peak_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and match, the largest five-minute distance."""
    return movement.peak_intensity(_t(spark, tables_dir, "trackable_object"))


def observation_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with the last clock read from the broadcast."""
    return readings.observation_clock(_t(spark, tables_dir, "trackable_object"), _t(spark, tables_dir, "clock_readings"))


def player_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season totals per player."""
    documents = docs_source.parse_documents(_t(spark, tables_dir, "match_documents"), docs_source.DOCUMENT)
    return season.player_season(_t(spark, tables_dir, "trackable_object"), documents)


def pitch_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the pitch each team controls in every frame."""
    documents = docs_source.parse_documents(_t(spark, tables_dir, "match_documents"), docs_source.DOCUMENT)
    return control.pitch_control(_t(spark, tables_dir, "trackable_object"), documents)


def join_broken_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track with the first track of its chain."""
    return tracks.join_broken_tracks(_t(spark, tables_dir, "trackable_object"))


def similar_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar runs of other players for every five-second run."""
    return runs.similar_runs(_t(spark, tables_dir, "trackable_object"))


def correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each corrected match changes in the stored observations."""
    return corrections.correction_report(_t(spark, tables_dir, "match_archive"), _t(spark, tables_dir, "match_corrections"))


def distance_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identified player and match, total distance, rows and frame span."""
    return movement.distance_covered(_t(spark, tables_dir, "trackable_object"))


def speed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps, seconds and distance per identified player, match and speed band."""
    return movement.speed_zones(_t(spark, tables_dir, "trackable_object"))


def intensity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player row, its whole-second clock, position and five-minute distance."""
    return intensity.intensity_series(_t(spark, tables_dir, "trackable_object"), _t(spark, tables_dir, "timeframe"))


def most_intense_5_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and match, the most intense five minutes with start and end clocks."""
    return intensity.most_intense_5_minutes(_t(spark, tables_dir, "trackable_object"),
                                            _t(spark, tables_dir, "timeframe"))


def most_intense_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most intense five minutes computed straight from the listed raw files."""
    observations, frames = _raw_tracking(spark, tables_dir)
    return intensity.most_intense_5_minutes(observations, frames)


def intensity_with_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most intense five minutes labelled with the player from the match document."""
    best = most_intense_5_minutes(spark, tables_dir)
    documents = _t(spark, tables_dir, "match_documents")
    labels = metadata.player_labels(docs_source.parse_documents(documents, docs_source.DOCUMENT))
    return (best.join(labels.where(F.col("trackable_object").isNotNull()),
                      ["match_id", "trackable_object"], "left")
            .select("match_id", "trackable_object", "frame", "timestamp", "max_distance", "final_frame",
                    "final_timestamp", "player_id", "short_name", "team_id")
            .orderBy("match_id", "trackable_object", "frame", "timestamp", "player_id"))


# Spread ----------------------------------------------------------------------------------------

def pairwise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of objects in each frame with their distance."""
    return spread.pairwise_distances(_t(spark, tables_dir, "trackable_object"))


def frame_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct pairs of positions in each frame, joined without a shuffle from positions stored by frame.

    Every call stores the positions in a folder of its own.
    """
    observations, name = _t(spark, tables_dir, "trackable_object"), f"positions_{uuid4().hex}"
    buckets = frame_store.buckets_for(observations.count(), spark.sparkContext.defaultParallelism)
    # Repeats are counted within buckets too, so no task holds more than a bucket.
    by_frame = observations.repartition(buckets, *frame_store.FRAME)
    return spread.pairs_of_positions(frame_store.write_positions(
        spread.weighted_positions(by_frame), name, _out(spark, name, tables_dir), buckets))


def spread_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed pairwise distance per match and two-minute bucket."""
    return spread.spread_by_window(_t(spark, tables_dir, "trackable_object"))


def ranked_spread_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's two-minute buckets ranked by spread."""
    return spread.ranked_spread_windows(_t(spark, tables_dir, "trackable_object"))


def spread_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each two-minute bucket's spread next to the previous bucket's."""
    return spread.spread_trend(_t(spark, tables_dir, "trackable_object"))


def window_start_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and nominal end clock of every two-minute bucket."""
    return spread.window_start_clock(_t(spark, tables_dir, "trackable_object"), _t(spark, tables_dir, "timeframe"))


def highest_spread_2_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the two-minute bucket with the largest spread, with clocks."""
    return spread.highest_spread_2_minutes(_t(spark, tables_dir, "trackable_object"),
                                           _t(spark, tables_dir, "timeframe"))


HIGHEST_SPREAD_SQL = resources.files("pitchtrace.plans").joinpath("highest_spread.sql").read_text()


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and answer ``statement`` over them.

    Spark parses, analyses and optimises the text exactly as it would the
    same query written with the DataFrame API.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def highest_spread_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-spread report answered as one SQL statement over named views."""
    names = ("trackable_object", "timeframe")
    return sql_over_views(spark, {n: _t(spark, tables_dir, n) for n in names}, HIGHEST_SPREAD_SQL)


def highest_spread_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-spread two minutes computed straight from the listed raw files."""
    observations, frames = _raw_tracking(spark, tables_dir)
    return spread.highest_spread_2_minutes(observations, frames)


def spread_with_match_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-spread two minutes labelled with the match date and team names."""
    best = highest_spread_2_minutes(spark, tables_dir)
    documents = _t(spark, tables_dir, "match_documents")
    labels = metadata.match_labels(docs_source.parse_documents(documents, docs_source.DOCUMENT))
    return (best.join(labels, "match_id", "left")
            .orderBy("match_id", "window_id", "initial_timestamp"))
