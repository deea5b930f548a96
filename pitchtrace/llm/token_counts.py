"""Token counts by a map-side lookup in two tiers.

Counting needs only the number of ids of each word. The most frequent words of the corpus are encoded once and sent to
every task as a compact table. Words that aren't in it are encoded where they occur and kept in the worker's
cache. Words are never shuffled: a task sends only its own most frequent ones, a bounded number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.tokens import WordEncoder, pieces, text_groups

FREQUENT = 32_768  # words in the table that all tasks get
FROM_TASK = 8_192  # words that a task proposes for it
HELD = 500_000  # different words that a task counts at once; beyond them it forgets the rarest
LONGEST = 64  # characters of a word worth keeping


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for texts in text_groups(batch.column(0).to_pylist()):
            counts.update(chain.from_iterable(pieces(t) for t in texts if t))
            if len(counts) > HELD:
                counts = Counter(dict(counts.most_common(HELD // 2)))
    top = [(w, n) for w, n in counts.most_common(FROM_TASK) if len(w) <= LONGEST]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                      pa.array([n for _, n in top], pa.int64())], names=["word", "uses"])


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> list[str]:
    """The words of the one column of ``texts`` that tasks saw most often, the most frequent first."""
    proposed = texts.mapInArrow(_frequent_words, "word string, uses long")
    top = proposed.groupBy("word").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(most)
    return [r["word"] for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every document.

    Needs ``text``, which is dropped; other columns pass through unless they have the name of a result column.
    ``tokenizer`` is the definition of a tokenizer; counts are those of whole texts without added special tokens. A
    null text counts as empty.
    """
    words = frequent_words(docs.select("text"))
    lengths = WordEncoder(tokenizer).count(words)
    table = docs.sparkSession.sparkContext.broadcast((tokenizer, words, lengths))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(table)
        for batch in batches:
            counts = [encoder.count(texts) for texts in text_groups(batch.tolist())]
            yield pd.Series(list(chain.from_iterable(counts)), dtype="int64")

    others = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(F.struct(*others).alias("row"),
                          F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens("text").alias("n_tokens"))
    return counted.select("row.*", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


@lru_cache(maxsize=1)
def _encoder(table: Broadcast) -> WordEncoder:
    """The encoder of this Python worker, which keeps its cache from task to task."""
    definition, words, lengths = table.value
    return WordEncoder(definition, known=(words, lengths))
