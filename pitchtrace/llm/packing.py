"""Mixture-controlled packing of token ids into training sequences.

The documents of a source form a queue. A window of consecutive sequences is filled by deficit round-robin: each
queue in turn gives the tokens its share of the window allows, and what rounding leaves over is carried to the
next window. After w windows a queue of n tokens has given exactly ``w * n // windows`` of them, so a document's
place follows from its place in the queue alone: tasks carry deficits across partitions by a small table of
queue sums, and token ids are shuffled only if there are too many queues for one task to know them all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchtrace.llm.common import broadcast_if_small, checkpointed, releasing_memory, running_total
from pitchtrace.llm.tokens import WordEncoder, text_groups
from pitchtrace.llm.word_tokens import LetterEncoder

SEQUENCE = 4096
WINDOW = 16 * SEQUENCE
MOST_QUEUES = 4096
CACHED_PIECES = 400_000  # workers hold the cache while the executor does other work
CACHED_WORDS = 800_000
ENCODED = "part int, queue string, doc_id long, before long, tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length int")


@lru_cache(maxsize=1)
def _encoder(definition: str, cached_words: int) -> LetterEncoder | WordEncoder:
    """This Python worker's encoder: the faster one if the tokenizer drops white space and marks the ends of words."""
    tokenizer = Tokenizer.from_str(definition)
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        return LetterEncoder(tokenizer, cached_words)
    return WordEncoder(definition, CACHED_PIECES)


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, cached_words: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document, with the number of ids that this task put into the same queue before."""
    encoder, part = _encoder(definition, cached_words), TaskContext.get().partitionId()
    width = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    given: dict[str | None, int] = defaultdict(int)
    for batch in batches:
        rows = iter(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for texts in text_groups(batch.column(2).to_pylist()):
            ids, sizes = encoder.encode(texts)
            ends, out = sizes.cumsum(), []
            for start, end in zip((ends - sizes).tolist(), ends.tolist()):
                queue, doc_id = next(rows)
                out.append((part, queue, doc_id, given[queue], end - start + 1,
                            np.append(ids[start:end], end_id).astype(width).tobytes()))
                given[queue] += end - start + 1
            yield _batch(out, ENCODED)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      names=[n for n, _ in fields])


class Layout:
    """Where each token of each queue goes, given the queues' sizes."""

    def __init__(self, sizes: list[int], window: int, sequence: int) -> None:
        self.total, self.sequence = sum(sizes), sequence
        self.sizes = sizes
        self.windows = max(-(-self.total // window), 1)
        self.whole, self.rest = np.divmod(np.array(sizes, np.int64), self.windows)

    def given(self, windows: int) -> np.ndarray:
        """Tokens that each queue has given after so many windows; two small products never overflow."""
        return windows * self.whole + windows * self.rest // self.windows

    def pieces(self, queue: int, start: int, tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut ``tokens`` tokens from ``start`` of a queue: where each piece starts, its length, sequence and offset."""
        at, end = start, start + tokens
        while at < end:
            window = -(-(at + 1) * self.windows // self.sizes[queue]) - 1
            before, after = self.given(window), self.given(window + 1)
            place = int(after[:queue].sum() + before[queue:].sum()) + at - int(before[queue])
            stop = min(end, int(after[queue]))
            while at < stop:
                sequence, offset = divmod(place, self.sequence)
                length = min(stop - at, self.sequence - offset)
                yield at - start, length, sequence, offset
                at, place = at + length, place + length

    def padded(self, sequence: int) -> int:
        """Length of a sequence with padding: only the last isn't full, and a power of two needs no padding."""
        used = min(self.total - sequence * self.sequence, self.sequence)
        return used if used & (used - 1) == 0 else self.sequence


def _place(batches: Iterator[pa.RecordBatch], layout: Layout, numbers: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, size = [], 0
        for queue, doc_id, start, tokens, data in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.frombuffer(data, f"<u{len(data) // tokens}").astype("<u4")
            for first, length, sequence, offset in layout.pieces(numbers[queue], start, tokens):
                out.append((doc_id, first, length, ids[first:first + length].tobytes(), tokens, sequence, offset,
                            layout.padded(sequence)))
            size += tokens
            if size > 4_000_000:
                yield _batch(out, PIECES)
                out, size = [], 0
        yield _batch(out, PIECES)


CUTS = "queue string, doc_id long, window long, at long, start long, length long, ids binary, doc_tokens long"


def _cut(batches: Iterator[pa.RecordBatch], windows: int) -> Iterator[pa.RecordBatch]:
    """The part of each document that falls into each window, given the size of its queue."""
    for batch in batches:
        out = []
        for queue, doc_id, start, tokens, data, size in zip(*(c.to_pylist() for c in batch.columns)):
            at, width = start, len(data) // tokens
            while at < start + tokens:
                window = -(-(at + 1) * windows // size) - 1
                stop = min(start + tokens, (window + 1) * size // windows)
                out.append((queue, doc_id, window, at, at - start, stop - at, data[(at - start) * width:(stop - start) * width], tokens))
                at = stop
        yield _batch(out, CUTS)


def _split(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    """Cut what has a place in the order of all tokens at the ends of sequences."""
    for batch in batches:
        out = []
        for doc_id, start, length, data, tokens, place in zip(*(c.to_pylist() for c in batch.columns)):
            ids, at = np.frombuffer(data, f"<u{len(data) // length}").astype("<u4"), 0
            while at < length:
                sequence, offset = divmod(place + at, layout.sequence)
                some = min(length - at, layout.sequence - offset)
                out.append((doc_id, start + at, some, ids[at:at + some].tobytes(), tokens, sequence, offset, layout.padded(sequence)))
                at += some
        yield _batch(out, PIECES)


def _pack_many(placed: DataFrame, sizes: DataFrame, window: int, sequence: int) -> DataFrame:
    """The same sequences for any number of queues: places come from a running total instead of a list of all queues."""
    total = sizes.agg(F.sum("tokens")).first()[0]
    layout = Layout([total], window, sequence)
    sizes = sizes.select(F.col("queue").alias("of_queue"), F.col("tokens").alias("size"))
    sized = placed.join(broadcast_if_small(sizes), F.col("queue").eqNullSafe(F.col("of_queue"))).drop("of_queue")
    cuts = sized.mapInArrow(lambda batches: releasing_memory(_cut(batches, layout.windows)), CUTS)
    return (running_total(cuts, ["window", "queue", "at"], F.col("length"), "place")
            .select("doc_id", "start", "length", "ids", "doc_tokens", "place")
            .mapInArrow(lambda batches: releasing_memory(_split(batches, layout)), PIECES))


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, sequence: int = SEQUENCE,
         cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack all documents into sequences of ``sequence`` tokens, every window holding the sources in proportion.

    Needs ``doc_id, text, source``; other columns are left out. ``tokenizer`` is the definition of a tokenizer, and
    ``end_id`` follows each document. A row of the result is one piece of a document in one sequence: where it starts in
    the document, its ids (little-endian, 32 bits), the sequence and the offset there, and the sequence's length with
    padding. Every token lies in exactly one piece. The proportions are those of all tokens, the only ones that every
    window can hold when nothing is dropped or repeated. A null text counts as empty and gives its end id,
    a null source is a source of its own, and repeated rows are packed as often as they occur. Each Python worker remembers
    the ids of about ``cached_words`` words, at some 200 bytes a word.
    """
    queued = docs.select(F.col("source").cast("string").alias("queue"), F.col("doc_id").cast("long"), "text")
    encoded = checkpointed(queued.mapInArrow(lambda batches: releasing_memory(_encode(batches, tokenizer, end_id, cached_words)), ENCODED))
    sums = encoded.groupBy("part", "queue").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col("part").alias("in_part"), F.col("queue").alias("in_queue"),
                        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    sizes = sums.groupBy("queue").agg(F.sum("tokens").alias("tokens"))
    queues = sizes.orderBy("queue").limit(MOST_QUEUES + 1).collect()
    same = (F.col("part") == F.col("in_part")) & F.col("queue").eqNullSafe(F.col("in_queue"))
    placed = (encoded.join(broadcast_if_small(bases), same)
              .select("queue", "doc_id", (F.col("base") + F.col("before")).alias("start"), "tokens", "ids"))
    if len(queues) > MOST_QUEUES:
        return _pack_many(placed, sizes, window, sequence)
    layout = Layout([r["tokens"] for r in queues], window, sequence)
    numbers = {r["queue"]: i for i, r in enumerate(queues)}
    return placed.mapInArrow(lambda batches: releasing_memory(_place(batches, layout, numbers)), PIECES)
