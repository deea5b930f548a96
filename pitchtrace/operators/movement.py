"""Player movement: steps, rolling five-minute distance and the most intense window.

A trajectory is the observations of one (match_id, trackable_object) in the
order frame, track_id, x, y (nulls first).

Exact copies of a row (repeated frame records) are collapsed first by a
grouped count with map-side partial aggregation, so a record delivered many
times costs one row instead of many. A copy sits next to its original in the
trajectory order, so its step is 0 (null if its position is null) and it
adds nothing to any sum; only the count of non-null steps has to know about
it.

No trajectory has to fit in one task. Frames are cut into chunks of
``chunk`` frames (four window lengths by default). A chunk is processed
together with the first ``span`` frames of the next chunk, which is all a
forward window starting in the chunk can reach, so each window partition
holds at most ``chunk + span`` frames of one object. The step into the first
row of a chunk needs the last row before it, however far back: a small
per-chunk table of last rows, lagged over chunks, supplies it.

The window sum over frames [f, f + span] is the difference of two running
sums (frames up to f + span, minus frames before f). Spark evaluates growing
frames incrementally, so this is linear in the rows of a partition, where a
sliding frame would re-add every step of the window for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import from_micros, planar_distance, to_micros
from pitchtrace.operators.copies import BLOCK, expand_copies
from pitchtrace.session import stage

TRAJECTORY = ("match_id", "trackable_object")
STEP_ORDER = ("frame", "track_id", "x", "y")
FPS = 10
WINDOW_SECONDS = 300
WINDOW_FRAMES = FPS * WINDOW_SECONDS
CHUNK_WINDOWS = 4
# Unknown ids form one trajectory per match. Joins and windows key trajectories by
# non-null pairs (id or a filler, id is null), so plain equi-joins keep the hash partitioning
# the windows need, and no side of a join gets a filter that would keep Spark from
# reusing the shuffle of the other.
TRAJECTORY_KEY = ("match_key", "match_unknown", "object_key", "object_unknown")
GROUP = (*TRAJECTORY_KEY, "chunk")
NAN_STEP = 1 << 40


def player_observations(observations: DataFrame) -> DataFrame:
    """Rows without a height: players (and any ball row whose z is missing)."""
    return observations.where(F.col("z").isNull())


def _positions(players: DataFrame) -> DataFrame:
    """Distinct trajectory rows with the number of exact copies of each, and the trajectory key."""
    return (players.groupBy(*TRAJECTORY, *STEP_ORDER).agg(F.count(F.lit(1)).alias("copies"))
            .withColumns({"match_key": F.coalesce(F.col("match_id"), F.lit("")),
                          "match_unknown": F.col("match_id").isNull(),
                          "object_key": F.coalesce(F.col("trackable_object"), F.lit(0).cast("bigint")),
                          "object_unknown": F.col("trackable_object").isNull()}))


def _chunk_of(frame: Column, chunk: int) -> Column:
    return F.floor(frame / F.lit(chunk)).cast("bigint")


def _previous_rows(positions: DataFrame, chunk: int) -> DataFrame:
    """Per trajectory key and chunk: frame, x and y of the last row before the chunk.

    The last row of each chunk is a max over the ordering struct (partial
    aggregation); a lag over the chunks of a trajectory then hands it to the
    next non-empty chunk. This table has one row per chunk, not per frame.
    """
    # ``copies`` rides along last in the struct: it never changes which row is last, and it
    # makes this aggregate read the same collapsed rows as the other side of the join, shuffled once.
    last = (positions.withColumn("chunk", _chunk_of(F.col("frame"), chunk))
            .groupBy(*GROUP)
            .agg(F.max(F.struct(*STEP_ORDER, "copies")).alias("last")))
    previous = F.lag("last").over(Window.partitionBy(*TRAJECTORY_KEY).orderBy("chunk"))
    return (last.withColumn("previous", previous)
            .select(*GROUP, F.col("previous")["frame"].alias("chunk_prev_frame"),
                    F.col("previous")["x"].alias("chunk_prev_x"),
                    F.col("previous")["y"].alias("chunk_prev_y")))


def steps(players: DataFrame, exact: bool = False, span: int = 0, chunk: int | None = None) -> DataFrame:
    """Distinct trajectory rows with ``step``, ``gap``, ``n_steps``, ``chunk`` and ``owner``.

    ``step`` is the distance from the previous row (the first copy's step),
    ``gap`` the frames since that row (null on a trajectory's first row);
    ``n_steps`` counts the non-null steps of the row and its copies. With
    ``exact`` the step is a whole number of millionths (long). Rows with
    ``owner`` false are copies of the first ``span`` frames of the next
    chunk, present so that forward windows of the chunk are complete.
    """
    chunk = chunk or CHUNK_WINDOWS * max(span, WINDOW_FRAMES)
    if chunk < span:
        raise ValueError("a chunk must be at least one window long")
    positions = _positions(players)
    chunk_col = _chunk_of(F.col("frame"), chunk)
    if span > 0:
        # Each row once for its own chunk, and once more as a helper of the previous
        # chunk when it lies in the first ``span`` frames of its own.
        in_head = F.col("frame") - chunk_col * F.lit(chunk) < F.lit(span)
        shift = F.explode(F.when(in_head, F.array(F.lit(0), F.lit(-1))).otherwise(F.array(F.lit(0))))
        rows = (positions.withColumn("shift", shift)
                .withColumns({"chunk": chunk_col + F.col("shift"), "owner": F.col("shift") == 0})
                .drop("shift"))
    else:
        rows = positions.withColumns({"chunk": chunk_col, "owner": F.lit(True)})
    rows = rows.join(_previous_rows(positions, chunk), list(GROUP), "left")

    w = Window.partitionBy(*GROUP).orderBy(*STEP_ORDER)
    first = F.lag("frame").over(w).isNull()
    prev_frame = F.when(first, F.col("chunk_prev_frame")).otherwise(F.lag("frame").over(w))
    prev_x = F.when(first, F.col("chunk_prev_x")).otherwise(F.lag("x").over(w))
    prev_y = F.when(first, F.col("chunk_prev_y")).otherwise(F.lag("y").over(w))
    step = planar_distance(F.col("x"), F.col("y"), F.col("prev_x"), F.col("prev_y"))
    if exact:
        step = to_micros(step)
    has_position = F.col("x").isNotNull() & F.col("y").isNotNull()
    n_steps = (F.when(F.col("step").isNotNull(), 1).otherwise(0)
               + F.when(has_position, F.col("copies") - 1).otherwise(0)).cast("bigint")
    return (rows.withColumns({"prev_frame": prev_frame, "prev_x": prev_x, "prev_y": prev_y})
            .withColumns({"step": step, "gap": F.col("frame") - F.col("prev_frame")})
            .withColumn("n_steps", n_steps)
            .drop("prev_frame", "prev_x", "prev_y", "chunk_prev_frame", "chunk_prev_x", "chunk_prev_y"))


def _forward_sum(value: str, span: int) -> Column:
    w = Window.partitionBy(*GROUP).orderBy("frame")
    upto_end = w.rangeBetween(Window.unboundedPreceding, span)
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(upto_end), F.lit(0)) - F.coalesce(F.sum(value).over(before), F.lit(0))


def window_sums(players: DataFrame, span: int = WINDOW_FRAMES, exact: bool = False,
                chunk: int | None = None) -> DataFrame:
    """Distinct trajectory rows with ``window_sum``: non-null steps in [frame, frame + span].

    Null when the window holds no non-null step. Exact sums are longs of
    millionths. Only rows of their own chunk are returned.
    """
    with_steps = steps(players, exact=exact, span=span, chunk=chunk)
    if exact:
        total = F.when(_forward_sum("n_steps", span) > 0, _forward_sum("step", span))
        return with_steps.withColumn("window_sum", total).where(F.col("owner"))
    # A NaN would stay in a running sum for good. NaN steps are left out of it and counted above
    # the bits that count steps, so only windows that hold one are NaN.
    unknown = F.isnan("step")
    counted = with_steps.withColumns({"finite": F.when(~unknown, F.col("step")),
                                      "seen": F.col("n_steps") + F.when(unknown, F.lit(NAN_STEP)).otherwise(F.lit(0))})
    seen = _forward_sum("seen", span)
    total = F.when(seen >= NAN_STEP, F.lit(float("nan"))).when(seen > 0, _forward_sum("finite", span))
    return counted.withColumn("window_sum", total).where(F.col("owner")).drop("finite", "seen")


def _expanded(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Trajectory rows of ``players`` as often as they were delivered."""
    repeated = _positions(players).where(F.col("copies") > BLOCK).select("match_key", "match_unknown").distinct()
    return expand_copies(rows, "copies", [*TRAJECTORY, "frame"], repeated)


def step_distance(observations: DataFrame) -> DataFrame:
    """Per player row: distance since the previous row of its trajectory."""
    players = player_observations(observations)
    rows = _expanded(steps(players), players)
    has_position = F.col("x").isNotNull() & F.col("y").isNotNull()
    distance = F.when(F.col("copy") == 1, F.col("step")).when(has_position, F.lit(0.0))
    return rows.select(*TRAJECTORY, "frame", "track_id", "x", "y", distance.alias("distance"))


def rolling_distance(observations: DataFrame, span: int = WINDOW_FRAMES) -> DataFrame:
    """Per player row: distance covered in frames [frame, frame + span]."""
    players = player_observations(observations)
    rows = _expanded(window_sums(players, span), players)
    return rows.select(*TRAJECTORY, "frame", "track_id", "x", "y",
                       F.col("window_sum").alias("sum_distance"))


def peak_intensity(observations: DataFrame, span: int = WINDOW_FRAMES) -> DataFrame:
    """Per trajectory with a non-null step: the largest window sum (partial aggregation per chunk)."""
    sums = window_sums(player_observations(observations), span)
    return (sums.groupBy(*TRAJECTORY).agg(F.max("window_sum").alias("max_distance"))
            .where(F.col("max_distance").isNotNull()))


def distance_covered(observations: DataFrame) -> DataFrame:
    """Per identified player and match: total distance, rows, first and last frame."""
    players = player_observations(observations).where(F.col("trackable_object").isNotNull())
    return (steps(players).groupBy(*TRAJECTORY).agg(
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("total_distance"),
        F.sum("copies").alias("n_observations"),
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
    ))


# Speed bands in metres per second, lower bounds: the standing / walking / jogging / running /
# high-speed running / sprinting split common in match-analysis literature (0.7, 7.2, 14.4, 19.8
# and 25.2 km/h, rounded to 0.2, 2.0, 4.0, 5.5 and 7.0 m/s).
SPEED_ZONES = (("standing", 0.0), ("walking", 0.2), ("jogging", 2.0), ("running", 4.0),
               ("high_speed", 5.5), ("sprinting", 7.0))


def speed_zones(observations: DataFrame, fps: int = FPS) -> DataFrame:
    """Per identified player, match and speed band: steps, seconds and distance spent in it.

    A step's speed is its distance over the time since the previous row
    (frame gap / fps), so a gap in tracking spreads its straight-line
    distance over the whole gap. Steps with no time (copies, clashes in one
    frame) or no distance are left out.
    """
    players = player_observations(observations).where(F.col("trackable_object").isNotNull())
    moved = (steps(players).where(F.col("step").isNotNull() & (F.col("gap") > 0))
             .withColumn("speed", F.col("step") / (F.col("gap") / F.lit(float(fps)))))
    zone = F.lit(None).cast("string")
    for name, lower in SPEED_ZONES:
        zone = F.when(F.col("speed") >= F.lit(lower), F.lit(name)).otherwise(zone)
    return (moved.withColumn("zone", zone)
            .groupBy(*TRAJECTORY, "zone")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 (F.sum("gap") / F.lit(float(fps))).alias("seconds"),
                 F.sum("step").alias("distance")))


def most_intense_windows(observations: DataFrame, span: int = WINDOW_FRAMES) -> DataFrame:
    """(match_id, trackable_object, frame, max_distance) of every window that ties the maximum.

    Sums are exact millionths, so ties are decided by integer equality. Each
    chunk keeps only its own best rows (a window over the partition the sums
    already use). These are staged, and the trajectory maximum is aggregated and
    joined to them, so the tied rows of an object that never moves stay spread out.
    """
    sums = window_sums(player_observations(observations), span, exact=True)
    local_best = F.max("window_sum").over(Window.partitionBy(*GROUP))
    candidates = stage(sums.withColumn("local_best", local_best)
                       .where(F.col("window_sum") == F.col("local_best"))
                       .select(*dict.fromkeys([*TRAJECTORY, *TRAJECTORY_KEY]), "frame", "window_sum").distinct())
    best = candidates.groupBy(*TRAJECTORY_KEY).agg(F.max("window_sum").alias("best"))
    return (candidates.join(best, list(TRAJECTORY_KEY))
            .where(F.col("window_sum") == F.col("best"))
            .select(*TRAJECTORY, "frame", from_micros(F.col("best")).alias("max_distance")))
