"""Importance resampling: the documents whose n-grams look most like those of a target.

N-grams are counted in hashed buckets. A bucket that the target fills more than the corpus does gains a document
weight, and random noise added to the weights turns the highest scores into a random draw in proportion to them. The
lowest score drawn is found by weighted medians of medians, so no more than the drawn documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import checkpointed, releasing_memory, running_total

BUCKETS = 10_000
GRAM_WORDS = 2
LAST_ID = (1 << 63) - 1
# Words are runs of digits, letters and characters beyond ASCII; A-Z become a-z and all other bytes become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
Key = tuple[int, int]


def _gram_buckets(texts: list[bytes | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of one or two words of all texts, and how many runs and words each text has."""
    words = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    sizes = sum(np.maximum(n_words - n, 0) for n in range(GRAM_WORDS))
    grams = chain.from_iterable(chain(w, *(map(b" ".join, zip(*(w[i:] for i in range(n)))) for n in range(2, GRAM_WORDS + 1)))
                                for w in words)
    return np.fromiter(map(crc32, grams), np.int64, int(sizes.sum())) % buckets, sizes, n_words


def gram_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all rows of ``text`` fall into each bucket. Every task sends one row for a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_gram_buckets(batch.column(0).to_pylist(), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = (texts.select(F.col("text").cast("binary")).mapInArrow(lambda b: releasing_memory(count(b)), "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the corpus, one added to counts."""
    corpus_size, target_size = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log(float((t + 1) * corpus_size) / float((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gram_weight(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the mean gain of the n-grams rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return releasing_memory(map(of_batch, batches))

    def of_batch(batch: pd.Series) -> pd.DataFrame:
        found, sizes, n_words = _gram_buckets(batch.tolist(), len(gains))
        total = np.concatenate(([0], gains[found].cumsum()))
        ends = sizes.cumsum()
        return pd.DataFrame({"n_words": n_words, "n_features": sizes,
                             "weight": (total[ends] - total[ends - sizes]) // np.maximum(sizes, 1)})

    return weigh(text.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends only on the seed and the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def _parts(batches: Iterator[pa.RecordBatch], low: Key | None, high: Key | None, pivot: Key | None) -> Iterator[pa.RecordBatch]:
    """Size and median of this task's keys between two others, above (1), at (0) and below (-1) the pivot."""
    keys = np.concatenate([np.zeros((0, 2), np.int64), *(np.column_stack([c.to_numpy() for c in b.columns]) for b in batches)])

    def compared(key: Key) -> np.ndarray:
        """1 for keys above ``key``, 0 for equal ones, -1 for those below."""
        first, second = ((keys[:, i] > key[i]).astype(int) - (keys[:, i] < key[i]) for i in (0, 1))
        return np.where(first != 0, first, second)

    if low:
        keys = keys[compared(low) > 0]
    if high:
        keys = keys[compared(high) < 0]
    side = compared(pivot) if pivot else np.ones(len(keys), int)
    halves = [(s, part) for s in (1, 0, -1) if len(part := keys[side == s])]
    middle = [part[len(part) // 2] for _, part in halves]  # keys are sorted within each task
    yield pa.RecordBatch.from_arrays(
        [pa.array([s for s, _ in halves], pa.int64()), pa.array([len(p) for _, p in halves], pa.int64()),
         *(pa.array([int(m[i]) for m in middle], pa.int64()) for i in (0, 1))], names=["side", "size", "score", "tie"])


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    half, passed = sum(size for _, size in medians) / 2, 0
    for key, size in sorted(medians):
        passed += size
        if passed >= half:
            return key
    raise ValueError("no keys")


def nth_largest(keys: DataFrame, n: int) -> Key:
    """The n-th largest pair of the two long columns of ``keys``, which has at least ``n`` rows (n from 1).

    Each round takes the median of every partition's remaining keys, and of these the median weighted by how many keys
    remain there. A quarter of the remaining keys at least lies on either side of it, so the side without the key sought
    is discarded. Rounds send one row per partition to the driver; when an eighth of the keys is left, they're
    written anew, so all rounds together read a few times the keys.
    """
    keys = checkpointed(keys.toDF("score", "tie").sortWithinPartitions("score", "tie"))
    low = high = pivot = None

    def split() -> list:
        bounds = low, high, pivot
        return keys.mapInArrow(lambda b: _parts(b, *bounds), "side long, size long, score long, tie long").collect()

    left = split()
    written = sum(r["size"] for r in left)
    while True:
        size = sum(r["size"] for r in left)
        if size * 8 < written:
            keys, written = checkpointed(keys.filter(_between(low, high))), size
        pivot = _weighted_median([((r["score"], r["tie"]), r["size"]) for r in left])
        found = split()
        above, at = (sum(r["size"] for r in found if r["side"] == s) for s in (1, 0))
        if above < n <= above + at:
            return pivot
        side = 1 if n <= above else -1
        if side == 1:
            low = pivot
        else:
            n, high = n - above - at, pivot
        left = [r for r in found if r["side"] == side]


def _between(low: Key | None, high: Key | None) -> Column:
    key = F.struct("score", "tie")
    low, high = (F.struct(*(F.lit(v).cast("long") for v in k)) if k else None for k in (low, high))
    return (F.lit(True) if low is None else key > low) & (F.lit(True) if high is None else key < high)


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` % of the documents that have ``least_words`` words, favouring those that resemble ``target``.

    Needs ``doc_id, text`` of documents and ``text`` of the target. Other columns of documents pass through unless they
    have the name of a result column. Adds ``n_features`` (n-grams, repeats counted), ``weight``, ``score`` (weight
    and noise) and ``rank``, which counts the documents drawn from 1 by descending score and is null for all others.
    Ties go to the smaller id, null ids last; rows that repeat an id and a score rank in any order. A null text counts as
    empty: no n-grams, weight 0, never drawn unless ``least_words`` is 0. An empty target is a uniform one.
    """
    gains = bucket_gains(gram_counts(docs, buckets), gram_counts(target, buckets))
    others = [c for c in docs.columns if c not in ("text", "n_features", "weight", "score", "rank")]
    weighed = docs.select(F.struct(*others).alias("row"), F.col("doc_id").alias("id"), gram_weight(F.col("text"), gains).alias("found"))
    scored = checkpointed(weighed.select(
        "row", "found.*", (F.col("found.weight") + noise(F.col("id"), seed)).alias("score"),
        F.bitwise_not(F.coalesce(F.col("id").cast("long"), F.lit(LAST_ID))).alias("tie")))
    eligible = F.col("n_words") >= least_words
    drawn = scored.filter(eligible).count() * percent // 100
    columns = ["row.*", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, tie = nth_largest(scored.filter(eligible).select("score", "tie"), drawn)
    wins = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") >= F.lit(tie).cast("long"))))
    winners = scored.filter(wins).withColumns({"behind": -F.col("score"), "after": F.bitwise_not("tie")})
    placed = running_total(winners, ["behind", "after"], F.lit(1), "place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)  # rows that repeat the last key may be too many
    return placed.select(*columns, rank.alias("rank")).union(
        scored.filter(~wins).select(*columns, F.lit(None).cast("long")))
