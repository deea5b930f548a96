"""Files of token ids: written in order of document, compressed block by block, and read back.

A file is a row of segments, each followed by a line end. A segment has a header, a table with the ids and lengths of its
documents and the share of each token id, a table of blocks, and the blocks themselves (see ``range_coder``). Spark's text writer puts the segments on any
file system it knows, with its usual commit of whole tasks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.llm import range_coder
from pitchtrace.llm.tokens import text_groups, word_encoder

HEADER = struct.Struct("<4sIIQII")  # magic, file number, documents, ids, blocks, bytes of the first table
MAGIC = b"TIDS"
SEGMENT_IDS = 2_000_000
NO_ID = -(1 << 63)
ROWS = "file int, doc_id long, before long, tokens long, ids binary"


def segment(file: int, doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """Documents and their ids, one after the other, as bytes."""
    named = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    if len(ids) and int(ids.max()) >= range_coder.IDS:
        raise ValueError(f"token ids must be below {range_coder.IDS}")
    parts = range_coder.shares(ids)
    documents = zlib.compress(np.concatenate([parts, named, sizes]).astype("<i8").tobytes(), 1)
    blocks, checks = range_coder.encode(ids, parts)
    table = np.array([list(map(len, blocks)), checks], "<u4").tobytes()
    header = HEADER.pack(MAGIC, file, len(named), len(ids), len(blocks), len(documents))
    return b"".join([header, documents, table, *blocks])


def read_segments(data: bytes, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """File number, document ids, sizes and token ids of each segment of a file."""
    at = 0
    while at < len(data):
        if data[at:at + 4] != MAGIC or at + HEADER.size > len(data):
            raise ValueError(f"{path}: no segment at byte {at}")
        _, file, documents, count, blocks, size = HEADER.unpack_from(data, at)
        at += HEADER.size
        parts, table = np.split(np.frombuffer(zlib.decompress(data[at:at + size]), "<i8"), [range_coder.IDS])
        lengths, checks = np.frombuffer(data, "<u4", 2 * blocks, at + size).reshape(2, -1)
        ends = at + size + 8 * blocks + lengths.cumsum(dtype=np.int64)
        if blocks and ends[-1] >= len(data):
            raise ValueError(f"{path}: the last segment is cut off")
        coded = [data[end - length:end] for end, length in zip(ends.tolist(), lengths.tolist())]
        yield file, table[:documents], table[documents:], range_coder.decode(coded, checks.tolist(), count, parts)
        at = (int(ends[-1]) if blocks else at + size) + 1


def _segments(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, file = word_encoder(definition), TaskContext.get().partitionId()
    doc_ids, sizes, ids = [], [], []

    def packed() -> pa.RecordBatch:
        data = segment(file, doc_ids, np.concatenate(sizes), np.concatenate(ids))
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["segment"])

    for batch in batches:
        named = iter(batch.column(0).to_pylist())
        for texts in text_groups(batch.column(1).to_pylist()):
            found, counts = encoder.encode(texts)
            ids.append(np.insert(found, counts.cumsum(), end_id))
            sizes.append(counts + 1)
            doc_ids += [next(named) for _ in texts]
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield packed()
                doc_ids, sizes, ids = [], [], []
    if doc_ids:
        yield packed()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``doc_id, text`` in ascending order of doc_id into ``folder``, which must not exist yet.

    ``tokenizer`` is the definition of a tokenizer with at most 65,536 ids, and ``end_id`` follows each document. A null
    text counts as empty, null ids come first, and rows that share an id follow each other in any order.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = ordered.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), "segment binary")
    segments.select(F.col("segment").cast("string")).write.text(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            before = 0
            for file, doc_ids, sizes, ids in read_segments(content.as_py(), path):
                ends = sizes.cumsum()
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), file, np.int32)), pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(starts + before), pa.array(sizes),
                    pa.array([ids[s:e].tobytes() for s, e in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["file", "doc_id", "before", "tokens", "ids"])
                before += int(ends[-1])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: its ids (little-endian, 32 bits) and where they are.

    Files are numbered in order of their documents, and ``before`` counts the ids before a document in its file. Fails
    if a segment is cut off or a block doesn't match its checksum.
    """
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_read, ROWS)
