"""Near duplicates by SimHash fingerprints and pigeonhole blocks.

A fingerprint is cut into blocks. Two fingerprints that differ in at most d bits agree on all but d blocks, so
they share at least one choice of that many whole blocks. Fingerprints are brought together by those choices
and their Hamming distance is verified, so no close pair is missed and few others meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import checkpointed, releasing_memory
from pitchtrace.llm.components import components

BITS = 64
SEED = 42
TILE_ROWS = 4096
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _shingle_hashes(text: str | None, words: int) -> list[int]:
    parts = (text or "").encode().translate(LOWER).split()  # splits at the blanks 0x20 and 0x09-0x0D
    if not parts:
        return []
    whole = b" ".join(parts)
    ends = np.fromiter(map(len, parts), np.int64, len(parts)).cumsum() + np.arange(len(parts))
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(parts) - words + 1, 1)
    cuts = map(slice, starts[:last].tolist(), ends[min(words, len(parts)) - 1:].tolist())
    return list(map(xxhash.xxh64_intdigest, map(whole.__getitem__, cuts), repeat(SEED)))


def simhash(texts: list[str | None], words: int) -> np.ndarray:
    """Fingerprints (uint64): a bit is set if over half of the text's shingle hashes have it; no word gives 0."""
    hashes = [_shingle_hashes(t, words) for t in texts]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.fromiter(chain.from_iterable(hashes), np.uint64, int(sizes.sum())).view(np.uint8).reshape(-1, 8)
    row = np.repeat(np.arange(len(hashes)) * 256, sizes)
    out = np.zeros((len(hashes), 8), np.uint8)
    for k in range(8):
        counts = np.bincount(row + flat[:, k], minlength=256 * len(hashes)).reshape(-1, 256) @ BITS_OF_BYTE
        out[:, k] = np.packbits(counts * 2 > sizes[:, None], axis=1, bitorder="little")[:, 0]
    return out.view(np.uint64)[:, 0]


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of ``text`` as a long; hash of shingles is XXH64 with seed 42 over their UTF-8 bytes."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return releasing_memory(map(of_batch, batches))

    def of_batch(batch: pd.Series) -> pd.Series:
        parts = [simhash(batch[i:i + 256].tolist(), shingle_words) for i in range(0, len(batch), 256)]
        return pd.Series(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))

    return prints(text)


def block_count(fingerprints: int, distance: int) -> int:
    """The fewest blocks with which a random fingerprint meets less than eight others.

    Fewer blocks mean fewer copies of each fingerprint, more blocks fewer comparisons; any number finds all pairs.
    """
    for blocks in range(distance + 1, 4 * distance + 5):
        shared = BITS * (blocks - distance) // blocks
        if fingerprints * comb(blocks, distance) < 8 * 2 ** shared:
            return blocks
    return blocks


def block_masks(blocks: int, distance: int) -> list[int]:
    """Bit masks (as signed longs) of every choice of ``blocks - distance`` blocks."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    single = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(single, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_group(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all of ``prints`` (distinct) which close pairs connect, fewer than there are prints."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                reached.extend(left[near])
                links.extend((one, other) for other in left[near])
                left = left[~near]
    return links


def _link_batches(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (choice, shared, tile); a run may go on in the next batch."""
    held = np.zeros((0, 4), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            new = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.int64, copy=False)
            held = np.concatenate([held, new])
        if not len(held):
            continue
        starts = np.flatnonzero(np.concatenate(([True], (held[1:, :3] != held[:-1, :3]).any(axis=1))))
        until = len(held) if batch is None else starts[-1]
        ends = np.append(starts[1:], len(held))
        done = ends <= until
        starts, ends = starts[done], ends[done]
        prints = np.ascontiguousarray(held[:, 3]).view(np.uint64)
        twos = starts[ends - starts == 2]
        twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= distance]
        more = [link_group(prints[s:e], distance) for s, e in zip(starts, ends) if e - s > 2]
        links = np.array([*zip(prints[twos], prints[twos + 1]), *chain.from_iterable(more)], np.uint64).reshape(-1, 2)
        held = held[until:]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(links[:, i]).view(np.int64)) for i in (0, 1)],
                                         names=["a", "b"])


def close_links(prints: DataFrame, distance: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect the distinct longs of ``fingerprint`` as all pairs within ``distance`` would.

    A group that shares blocks is searched in one task. A group of more than ``tile_rows`` is cut into parts,
    and every two parts meet in a task of their own, so that memory stays bounded and no pair is left out.
    """
    masks = block_masks(block_count(prints.count(), distance), distance)
    shared = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"))
    large = (shared.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("size"))
             .filter(F.col("size") > tile_rows)
             .select("choice", "shared", F.ceil(F.col("size") / tile_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    tiles = (shared.join(large, ["choice", "shared"], "left")
             .withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("choice", "shared",
                     (F.least("part", "other").cast("long") * parts + F.greatest("part", "other")).alias("tile"),
                     "fingerprint"))
    keys = ["choice", "shared", "tile"]
    return (tiles.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(lambda batches: releasing_memory(_link_batches(batches, distance)), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents that chains of fingerprints within ``distance`` bits connect.

    Needs ``doc_id`` and ``text``; other columns pass through unless they have the name of a result column. Adds
    ``fingerprint`` (16 hex digits), ``component_id``, the least doc_id that can be reached, and ``component``, a
    number of the group that doesn't depend on ids. Texts without
    words, null ones too, have fingerprint zero and are linked like any other. Equal fingerprints count once in
    the search, however many documents have them. A component whose ids are all null has a null component_id.
    """
    others = [c for c in docs.columns if c not in ("text", "fingerprint", "component_id", "component")]
    rows = checkpointed(docs.select(F.struct(*others).alias("row"), F.col("doc_id").alias("id"),
                                    fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = components(close_links(prints.select("fingerprint"), distance))
    named = (prints.join(groups, prints.fingerprint == groups.node, "left")
             .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")))
    # Written first, so that Spark can split the rows of a very large component when it joins them.
    least = checkpointed(named.groupBy("component").agg(F.min("id").alias("component_id")))
    ids = named.join(least, "component").select("fingerprint", "component_id", "component")
    return rows.join(ids, "fingerprint").select(
        "row.*", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component")
