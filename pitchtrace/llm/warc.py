"""Zstandard-compressed WARC archives of web pages: written with a shared dictionary, and read back.

An archive starts with a skippable frame that holds the dictionary. Every record is a frame of its own, so it can be
decoded alone. Spark's text writer puts the frames on any file system it knows, with its usual commit of whole
tasks; the line separator it adds after each is an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.llm.common import checkpointed

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 * 1024
SAMPLE_PAGES = 256
LEAST_REVISIT = 100
READ_BYTES = 32 * 1024
SAFE = "!#$%&'()*+,/:;=?@[]~"  # what a URL may hold as it is; blanks and controls would break a header
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=SAFE)}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on a few records, or the records' own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"


def _frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The dictionary frame and then a frame for each page of this task, or nothing if it has no page."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    pages = (record(page_id, url, (html or "").encode(), digest, refers_to, date)
             for page_id, url, html, digest, refers_to in rows)
    first = list(islice(pages, SAMPLE_PAGES))
    if not first:
        return
    words = _dictionary(first)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True,
                                      write_content_size=True)
    frames = chain([struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words], map(packer.compress, chain(first, pages)))
    while some := list(islice(frames, 512)):
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], names=["frame"])


def with_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Add ``digest`` (SHA-256 of the html) and ``refers_to``, the least page with the same html if that is another.

    Pages of less than ``least`` bytes refer to none. Only pages whose html occurs again meet a partner in the join.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    first = checkpointed(hashed.filter(F.octet_length("html") >= least).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                         .filter("pages > 1").drop("pages"))
    return hashed.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as one archive a task into ``folder``, which must not exist yet.

    Each page is one record. A page whose html of 100 bytes or more has occurred under a smaller page_id is a revisit
    of that page and has no payload. Rows that repeat the smallest id are all responses; a page without an id revisits
    one that has one. A null html is an empty payload. ``date`` is the capture date, which the pages don't have.
    """
    frames = with_revisits(pages).mapInArrow(lambda batches: _frames(batches, date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(folder)


def _records(data: bytes, path: str) -> Iterator[bytes]:
    """Each record of an archive, decoded with the dictionary of its leading frame."""
    view, at, reader = memoryview(data), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError(f"{path}: a skippable frame at byte {at} is longer than the file")
            if magic == DICTIONARY_MAGIC and at == 0:
                words = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                reader = zstandard.ZstdDecompressor(dict_data=words)
            at += 8 + size
            continue
        if reader is None or view[at:at + 4] != FRAME_MAGIC:
            raise ValueError(f"{path}: no record frame at byte {at}")
        frame, out = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError(f"{path}: the last record is cut off")
            some = view[at:at + READ_BYTES]
            out.append(frame.decompress(some))
            at += len(some) - len(frame.unused_data)
        yield b"".join(out)


def _headers(block: bytes, first: str, path: str) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows them."""
    head, blank, rest = block.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not blank or not lines[0].startswith(first) or not all(": " in line for line in lines[1:]):
        raise ValueError(f"{path}: bad {first} header: {head[:80]!r}")
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}, rest


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes, path: str = "record") -> tuple:
    """The fields of ``RECORDS`` of one decoded record; raises ValueError if a length or digest is wrong."""
    fields, rest = _headers(data, "WARC/1.1", path)
    length, kind = int(fields["content-length"]), fields["warc-type"]
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{path}: a record of {fields['warc-record-id']} isn't {length} bytes long")
    http, payload = _headers(rest[:length], "HTTP/1.1", path)
    size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{path}: the payload of {fields['warc-record-id']} doesn't match its header")
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page(fields.get("warc-refers-to")),
            size, digest, payload if kind == "response" else None)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            records = (parse_record(r, path.as_py()) for r in _records(content.as_py(), path.as_py()))
            while some := list(islice(records, 512)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, one row each; a revisit has no payload.

    Fails on a missing dictionary, a frame that is cut off, a bad header, or a length or digest that doesn't match.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read, RECORDS)
