"""Importance resampling against a direct computation, and the selection of a key against sorting."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from pitchtrace.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 50


def _grams(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [crc32(g.encode()) % BUCKETS for g in [*words, *map(" ".join, zip(words, words[1:]))]]


def _expected(docs: list[tuple], target: list[str | None], percent: int, least_words: int) -> dict:
    grams = {i: _grams(t) for i, t in docs}
    corpus = Counter(b for _, found in grams.values() for b in found)
    wanted = Counter(b for t in target for b in _grams(t)[1])
    s, t = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gains = [floor(1000 * log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(BUCKETS)]
    scored = {}
    for i, (_, found) in grams.items():
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        drawn = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored[i] = (len(found), weight, weight + floor(-1000 * log(-log(drawn))))
    order = sorted((i for i in scored if grams[i][0] >= least_words), key=lambda i: (-scored[i][2], i))
    ranks = {i: place + 1 for place, i in enumerate(order[:len(order) * percent // 100])}
    return {i: (*scored[i], ranks.get(i)) for i in scored}


@pytest.mark.parametrize(("percent", "least_words"), [(25, 3), (100, 0), (10, 10_000)])
def test_scores_and_ranks(spark, percent, least_words):
    pick = random.Random(3)
    words = "goal Kick corner näher 7 ÄRGER x_y don't 日本".split()
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 5, 40]))) for _ in range(150)]
    texts += [None, "", " ,;- ", "word " * 30_000, texts[0], texts[0]]
    docs = list(enumerate(texts))
    target = ["corner kick näher", None, "", "goal goal goal"]
    rows = spark.createDataFrame([(i, t, i % 3, "k") for i, t in docs], "doc_id long, text string, rank int, row string").repartition(5)
    found = importance.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent, least_words, buckets=BUCKETS)
    assert found.columns == ["doc_id", "row", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == _expected(docs, target, percent, least_words)


def test_rows_without_id_and_repeated_rows_are_drawn_last_and_once_each(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "a b c"), (None, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(docs, docs, 50, least_words=1).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 4
    assert importance.resample(docs.limit(0), docs.limit(0), 50).count() == 0


@pytest.mark.parametrize("values", [20, 100_000])
def test_nth_largest(spark, values):
    pick = random.Random(values)
    keys = [(pick.randrange(values) - 5, pick.randrange(-3, 3)) for _ in range(3000)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(7)
    ordered = sorted(keys, reverse=True)
    for n in (1, 2, 777, 3000):
        assert importance.nth_largest(table, n) == ordered[n - 1]
