"""Document fingerprints from closed syncmers.

A k-mer is a closed syncmer if the least of its inner substrings lies at its start or end. Whether it is one depends on
the k-mer alone, so a passage gives the same anchors in any context. A fingerprint keeps all anchors in the order of the
text, and two texts are alike as far as their anchors agree in one alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INNER = 8  # bytes of an inner substring, one machine word
K = 3 * INNER
ANCHOR = np.dtype([("hash", "<u4"), ("gap", "u1")])  # anchors are never more than K bytes apart
SLACK = 256  # bytes by which an anchor may lie off an alignment and still count
BLOCK = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions of the closed syncmers of at least K bytes."""
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] | words[width:] << np.uint64(8 * width)
    order = _mixed(words)
    span = K - INNER
    least = order
    for width in (1, 2, 4, 8):
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[:-1], order[span:])
    at = np.flatnonzero((order[:-span] == least) | (order[span:] == least))
    whole = _mixed(order[at] + _mixed(words[at + INNER] + _mixed(words[at + 2 * INNER])))
    return (whole >> np.uint64(32)).astype(np.uint32), at


def sketch(text: str | None) -> str:
    """Fingerprint of a text: 10 hex digits for each anchor, its hash and how many bytes it starts after the one before.

    An empty or null text has no anchors. Any other is framed by zero bytes, which make its first and its last 16 bytes
    anchors, so even a short text has some. The text's own bytes are inverted: as UTF-8 has no byte 255, none is zero.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return ""
    data = np.pad(~data, (INNER, max(INNER, K - INNER - len(data))))
    found = []
    for start in range(0, len(data) - K + 1, BLOCK):  # long texts piece by piece, overlapping by less than a k-mer
        hashes, at = _anchors(data[start:start + BLOCK + K - 1])
        found.append((hashes, at + start))
    hashes, places = map(np.concatenate, zip(*found))
    anchors = np.empty(len(hashes), ANCHOR)
    anchors["hash"], anchors["gap"] = hashes, np.diff(places, prepend=0)
    return anchors.tobytes().hex()


def _places(sketched: str) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of a fingerprint in ascending order, and where each occurs first."""
    anchors = np.frombuffer(bytes.fromhex(sketched), ANCHOR)
    hashes, first = np.unique(anchors["hash"], return_index=True)
    return hashes, anchors["gap"].cumsum(dtype=np.int64)[first]


def likeness(one: str, other: str) -> float:
    """Share (0 to 1) of the different anchors of either text that both have in one alignment, the one with most."""
    if one == other:
        return 1.0
    (a, a_places), (b, b_places) = _places(one), _places(other)
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    shifts = np.sort(a_places[in_a] - b_places[in_b])
    aligned = np.searchsorted(shifts, shifts + 2 * SLACK, "right") - np.arange(len(shifts))
    return float(aligned.max() / (len(a) + len(b) - len(shifts)))


def fingerprint(text: Column) -> Column:
    """``sketch`` of a text column; equal texts have equal fingerprints, and null counts as empty."""

    @F.pandas_udf("string")
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(sketch).astype(object)

    return sketches(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprint columns; null counts as the fingerprint of an empty text."""

    @F.pandas_udf("double")
    def alike(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(a or "", b or "") for a, b in zip(ones, others)], dtype="float64")

    return alike(one, other)
