"""Language identification by multilingual mixture inference.

A document is seen as a mixture: each of its n-grams comes from one of the known languages. Expectation-maximisation
estimates the proportions from the languages' n-gram likelihoods, and the set of languages is the one with the
best likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import releasing_memory

BUCKET_BITS = 16
NGRAM = 4  # bytes
STEPS = 20
UNKNOWN = "und"
RESULT = "lang string, score double, shares map<string,double>"


@dataclass
class LanguageModel:
    """``likelihood[bucket, i]``: probability of an n-gram of that bucket in ``languages[i]``."""

    languages: list[str]
    likelihood: np.ndarray


def has_letter(text: str) -> bool:
    return next(filter(str.isalpha, text), None) is not None


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the hashed byte n-grams of a lower-cased text, with their counts.

    A text with more n-grams than buckets is summed up by bucket, so what follows never grows with its length.
    """
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < NGRAM:
        data = np.pad(data, (0, NGRAM - len(data)))
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    if len(buckets) <= 1 << BUCKET_BITS:
        return buckets, np.ones(len(buckets), np.float32)
    counts = np.bincount(buckets)
    return np.flatnonzero(counts), counts[counts > 0].astype(np.float32)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            buckets, counts = ngrams(text)
            total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS))
            total += np.bincount(buckets, counts, 1 << BUCKET_BITS)
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at].astype(np.int64))],
                                         names=["lang", "bucket", "count"])


def train(labelled: DataFrame, docs_per_language: int = 2000) -> LanguageModel:
    """Learn n-gram likelihoods from ``doc_id, text, lang``, from about ``docs_per_language`` texts of each language.

    The texts are chosen by a hash of their id, so the choice is the same in every run, and no more than that
    sample and one count per language and bucket is ever moved. Rows with a null text or language are left out.
    """
    known = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = known.filter(chance < rates[F.col("lang")]).select("lang", "text").repartition(2 * len(sizes))
    counts = (chosen.mapInArrow(_count_batches, "lang string, bucket long, count long")
              .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(sizes)
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int)
    table[counts["bucket"].to_numpy(dtype=int), column] += counts["count"].to_numpy()
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32))


def _fit(likelihood: np.ndarray, counts: np.ndarray, total: float) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``likelihood`` that explain the n-grams best, and their log likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1], np.float32)
    for _ in range(STEPS if len(shares) > 1 else 0):
        better = shares * ((counts / (likelihood @ shares)) @ likelihood) / total
        moved = np.abs(better - shares).max()
        shares = better
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(likelihood @ shares))


def infer(model: LanguageModel, text: str | None, penalty: float = 4.0) -> tuple[str, float, dict[str, float]]:
    """The main language of a text, its share, and the share of every language chosen.

    Languages are added in order of their share in the full mixture while that raises the log likelihood by more
    than ``penalty`` times the log of the number of n-grams. A null text, one without a letter, and any
    text under a model without languages are ``und`` with score 0.
    """
    if not text or not model.languages or not has_letter(text):
        return UNKNOWN, 0.0, {}
    buckets, counts = ngrams(text)
    likelihood, total = model.likelihood[buckets], float(counts.sum())
    order = np.argsort(-_fit(likelihood, counts, total)[0], kind="stable")
    best, chosen = None, 0
    for n in range(1, len(order) + 1):
        shares, score = _fit(likelihood[:, order[:n]], counts, total)
        if best is not None and score - best[1] <= penalty * np.log(total):
            break
        best, chosen = (shares, score), n
    shares = {model.languages[i]: float(min(s, 1)) for i, s in zip(order[:chosen], best[0])}
    main = max(sorted(shares), key=shares.get)
    return main, shares[main], shares


def known_share(model: LanguageModel, text: str | None) -> float | None:
    """The part of a text (0 to 1) that the known languages explain together.

    What they don't explain falls to a background that gives every n-gram the same probability. A null text and one without
    a letter have none, and neither has any text under a model without languages.
    """
    if not text or not model.languages or not has_letter(text):
        return None
    buckets, counts = ngrams(text)
    background = np.full(len(buckets), 1 / (1 << BUCKET_BITS), np.float32)
    shares, _ = _fit(np.column_stack([model.likelihood[buckets], background]), counts, float(counts.sum()))
    return float(1 - shares[-1])


def detect_known_share(model: LanguageModel, text: Column) -> Column:
    """``known_share`` of every text."""

    @F.pandas_udf("double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return releasing_memory(pd.Series([known_share(model, t) for t in batch], dtype="float64") for batch in batches)

    return detect(text)


def detect_language(model: LanguageModel, text: Column, penalty: float = 4.0) -> Column:
    """A struct ``lang, score, shares`` for every text; see ``infer``."""

    @F.pandas_udf(RESULT)
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return releasing_memory(
            pd.DataFrame([infer(model, t, penalty) for t in batch], columns=["lang", "score", "shares"]) for batch in batches)

    return detect(text)
