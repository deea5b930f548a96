"""Near duplicates among embeddings by sorted projection passes.

Each pass hashes every vector by the signs of its projections on random directions and sorts by the concatenated signs, so
that close vectors tend to stand near each other. Every vector is compared with a window of those after it, and the links
of all passes are united. A pass moves a byte for each component; their rounding error is bounded, and pairs that this
leaves undecided are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import acos, cos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import broadcast_if_small, checkpointed, releasing_memory
from pitchtrace.llm.components import components

PASSES = 12
WINDOW = 256
TILE_ROWS = 2048
CENTRE_ROWS = 64
ROUNDING = 1e-5
SKETCHES = "pass int, size int, signs long, id long, codes binary, scale float, error float"


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _directions(size: int, passes: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, passes * 64))


def _sketches(batches: Iterator[pa.RecordBatch], passes: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For each pass, the signs of every vector's projections and the vector rounded to bytes, with the error made."""
    names = [f.split()[0] for f in SKETCHES.split(", ")]
    for batch in batches:
        sizes = pc.list_value_length(batch.column(1))
        for size in pc.unique(sizes).to_pylist():
            same = batch.filter(pc.equal(sizes, size))
            rows, n = _unit_rows(same.column(1)), same.num_rows
            scale = np.abs(rows).max(axis=1, keepdims=True) / 127
            codes = np.rint(rows / scale).astype(np.int8)
            error = np.linalg.norm(rows - codes * scale, axis=1)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            signs = np.packbits(rows @ _directions(size, passes, seed) > 0, axis=1).view(">u8").astype(np.uint64) >> np.uint64(1)
            for i in range(passes):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, i, np.int32)), pa.array(np.full(n, size, np.int32)), pa.array(signs[:, i].astype(np.int64)),
                    same.column(0), packed, pa.array(scale[:, 0].astype(np.float32)), pa.array(error.astype(np.float32))], names=names)


def _near(rows: np.ndarray, error: np.ndarray, run: np.ndarray, window: int, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Positions of linked rows at most ``window`` apart in the same run, and whether the link is certain.

    A link between two rows is left out if an earlier row is certainly linked to both. Of the three links it would be
    the one between the latest rows, so what is left still connects all that the links connect.
    """
    for start in range(0, len(rows), window):
        here, ahead = slice(start, start + window), slice(start, start + 2 * window)
        cosines = rows[here] @ rows[ahead].T
        slack = error[here, None] + error[None, ahead] * (1 + error[here, None]) + ROUNDING
        apart = np.arange(cosines.shape[1])[None, :] - np.arange(len(cosines))[:, None]
        allowed = (apart > 0) & (apart <= window) & (run[here, None] == run[None, ahead])
        possible = allowed & (cosines + slack >= least)
        if not possible.any():
            continue
        certain = possible & (cosines - slack >= least)
        first = certain.argmax(axis=0)
        needed = possible & ~(certain[first, :len(cosines)] & certain.any(axis=0)[:, None]).T
        a, b = np.nonzero(needed)
        yield a + start, b + start, certain[a, b]


def _window_links(batches: Iterator[pa.RecordBatch], window: int, least: float) -> Iterator[pa.RecordBatch]:
    """Links between close rows of sorted sketches. The last rows of a batch are compared with the next batch, too."""
    held: list = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        sizes = table.column("size").to_numpy()
        ids, runs = table.column("id").to_numpy(), table.column("pass").to_numpy()
        scale, error = table.column("scale").to_numpy(), table.column("error").to_numpy()
        codes = table.column("codes").to_pylist()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            rows = np.frombuffer(b"".join([codes[i] for i in at.tolist()]), np.int8).reshape(len(at), size) * scale[at, None]
            for a, b, certain in _near(rows, error[at], runs[at], window, least):
                yield pa.RecordBatch.from_arrays([pa.array(ids[at[a]]), pa.array(ids[at[b]]), pa.array(certain)], names=["a", "b", "certain"])
        held = table.slice(max(len(table) - window, 0)).combine_chunks().to_batches()


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def window_links(vectors: DataFrame, least: float, passes: int = PASSES, window: int = WINDOW, seed: int = 0) -> DataFrame:
    """Links ``a, b`` between vectors (``id, vector``) whose cosine is at least ``least``, enough to connect all pairs found.

    A pair is found if a pass puts it at most ``window`` places apart in the same partition; partitions are cut elsewhere in
    every pass. More passes find more.
    """
    order = ["pass", "size", "signs", "id"]
    sketches = vectors.mapInArrow(lambda b: releasing_memory(_sketches(b, passes, seed)), SKETCHES)
    found = checkpointed(sketches.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: releasing_memory(_window_links(b, window, least)), "a long, b long, certain boolean"))
    open_pairs = found.filter("not certain").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = vectors.toDF("a", "first").join(broadcast_if_small(open_pairs), "a")
    both = vectors.toDF("b", "second").join(broadcast_if_small(first, 20_000), "b")
    return found.filter("certain").select("a", "b").union(both.filter(_cosine("first", "second") >= least).select("a", "b"))


def _tile_counts(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between the guests and hosts of each tile (``tile``, sorted); a tile may go on in the next batch."""
    held: list = []
    for batch in chain(batches, [None]):
        held += [batch] if batch else []
        table = pa.Table.from_batches(held).combine_chunks() if held else []
        if not len(table):
            continue
        tile, ids = table.column("tile").to_numpy(), table.column("id").to_numpy()
        guest, core = (table.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("guest", "core"))
        ends = np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile) if batch is None else [])
        start, counts = 0, [np.zeros((0, 2), np.int64)]
        for end in ends.astype(int).tolist():
            rows = _unit_rows(table.column("vector").slice(start, end - start).combine_chunks())
            guests, hosts = np.flatnonzero(guest[start:end]), np.flatnonzero(~guest[start:end])
            linked = (rows[guests] @ rows[hosts].T >= least) & (ids[start + guests][:, None] != ids[start + hosts])
            inner = core[start + hosts]
            counts += [np.column_stack([ids[start + guests], linked.sum(axis=1)]),
                       np.column_stack([ids[start + hosts][inner], linked.sum(axis=0)[inner]])]
            start = end
        found = np.concatenate(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["id", "n"])
        held = table.slice(start).to_batches()


def _unit(vector: str) -> Column:
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return F.transform(vector, lambda x: x / length)


def link_counts(members: DataFrame, least: float, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``id, n_links`` of all ``members`` (``id, component, size, vector``): other members with a cosine of ``least`` or more.

    Members within half the greatest angle of their component's centre are linked with each other, whatever the centre, so
    they are only counted. The others are compared with all members, in tiles of bounded size.
    """
    half = cos(acos(least) / 2) + ROUNDING
    sample = members.filter(F.pmod(F.xxhash64("id"), "size") < CENTRE_ROWS)
    centres = sample.groupBy("component").agg(F.collect_list(_unit("vector")).alias("units")).select(
        F.col("component").alias("of"), F.aggregate(F.slice("units", 2, CENTRE_ROWS * 4), F.get("units", F.lit(0)),
                                                   lambda total, unit: F.zip_with(total, unit, lambda x, y: x + y)).alias("centre"))
    placed = checkpointed(members.join(broadcast_if_small(centres, 20_000), F.col("component") == F.col("of"), "left")
                          .withColumn("core", F.coalesce(_cosine("vector", "centre") >= half, F.lit(False))).drop("of", "centre"))
    cores = checkpointed(placed.groupBy("component").agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("outer")))
    sized = placed.join(broadcast_if_small(cores), "component")
    hosts, guests = (F.ceil(F.col(n) / tile_rows).cast("int") for n in ("size", "outer"))
    host, guest = (F.pmod(F.xxhash64("id"), n).cast("int") for n in (hosts, guests))

    def tiles(rows: DataFrame, host: Column, guest: Column, is_guest: bool) -> DataFrame:
        return rows.select(F.xxhash64("component", host, guest).alias("tile"), "component", F.lit(is_guest).alias("guest"), "core", "id", "vector")

    uneven = sized.filter("outer > 0")
    dealt = (tiles(uneven.withColumn("part", F.explode(F.sequence(F.lit(0), guests - 1))), host, F.col("part"), False)
             .union(tiles(uneven.filter("not core").withColumn("part", F.explode(F.sequence(F.lit(0), hosts - 1))), F.col("part"), guest, True)))
    met = (dealt.repartition("tile").sortWithinPartitions("tile").drop("component")
           .mapInArrow(lambda b: releasing_memory(_tile_counts(b, least)), "id long, n long"))
    return (met.union(sized.filter("core").select("id", F.col("cores") - 1))
            .groupBy("id").agg(F.sum("n").alias("n_links")))


def near_duplicates(rows: DataFrame, id_column: str, vector_column: str, least_cosine: float,
                    passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Every row with the number of other vectors it is linked to, and its group.

    Vectors are linked if their cosine is at least ``least_cosine``. Groups come from the links that the passes find (see
    ``window_links``); within them, all links are counted. Columns other than the vector pass through unless they have the name of
    a result column. Adds ``n_links``, ``component_id``, the least id that links lead to, and ``kept``, true for that id.

    Vectors that are null, empty, zero or hold null, infinite or NaN components link with nothing, nor do vectors of different
    sizes. Rows that repeat an id are one vector, the least of theirs. A row with a null id has no links and a null group.
    """
    others = [c for c in rows.columns if c not in (vector_column, "n_links", "component_id", "kept")]
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    vectors = (rows.filter(F.col(id_column).isNotNull() & finite & F.exists(vector_column, lambda x: x != 0))
               .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")))
    if not vectors.groupBy("id").count().filter("count > 1").isEmpty():
        vectors = checkpointed(vectors.groupBy("id").agg(F.min("vector").alias("vector")))
    groups = checkpointed(components(window_links(vectors, least_cosine, passes, window)).toDF("id", "component"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sized = checkpointed(groups.join(broadcast_if_small(sizes), "component"))
    members = vectors.join(broadcast_if_small(sized.filter("size > 2")), "id")
    counts = link_counts(members, least_cosine).union(sized.filter("size = 2").select("id", F.lit(1).cast("long")))
    known = sized.join(counts, "id").select(F.col("id").alias("of"), "component", "n_links")
    return (rows.select(F.struct(*others).alias("row"), F.col(id_column).cast("long").alias("id"))
            .join(broadcast_if_small(checkpointed(known)), F.col("id") == F.col("of"), "left")
            .select("row.*", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
