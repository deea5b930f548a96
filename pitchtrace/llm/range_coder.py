"""Adaptive context-mixing range coder for token ids below 65,536.

The ids of a segment are cut into blocks that are coded independently, each from a fresh state. Three predictions of
the next id are mixed: the id that last followed the last two ids (order 2), the id that last followed the last one
(order 1), and how often each id occurs in the segment (order 0). The weight of the first two follows how often
they have been right in the block.

All blocks advance together, one id at a time, so that each step is a few array operations over all of them.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 512
IDS = 1 << 16
SLOTS = 256  # remembered followers per block and order
WEIGHT_BITS = 12
RIGHT, LEAST, RATE = 2000, 16, 4  # a prediction's weight moves towards RIGHT or 0, and LEAST is added
SHARE_BITS = 18  # the order-0 shares of all ids sum up to one in this many bits
U = np.uint64
WORD, MASK = U(32), U((1 << 32) - 1)


def shares(ids: np.ndarray) -> np.ndarray:
    """Order-0 shares of all ids; an id that occurs has at least one part in 2 ** SHARE_BITS."""
    counts = np.bincount(ids, minlength=IDS).astype(np.int64)
    spare = (1 << SHARE_BITS) - np.count_nonzero(counts)
    parts = counts * spare // max(len(ids), 1) + (counts > 0)
    parts[counts.argmax()] += (1 << SHARE_BITS) - parts.sum()
    return parts


class _Blocks:
    """What coder and decoder know of every block."""

    def __init__(self, blocks: int) -> None:
        self.lane = np.arange(blocks) * SLOTS
        self.follows1, self.follows2 = np.zeros((2, blocks * SLOTS), np.int32)
        self.weight1, self.weight2 = np.zeros((2, blocks), np.int64)
        self.slot1, self.slot2, self.last = self.lane, self.lane, np.zeros(blocks, np.int64)
        self.low, self.size = np.zeros(blocks, U), np.full(blocks, ~U(0))

    def guesses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 guess, and the interval's parts: one weight unit, and where either guess ends."""
        unit = self.size >> U(WEIGHT_BITS)
        end2 = unit * (self.weight2 + LEAST).view(U)
        return (self.follows2.take(self.slot2), self.follows1.take(self.slot1), unit, end2,
                end2 + unit * (self.weight1 + LEAST).view(U))

    def learn(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        self.weight2 += hit2 * RIGHT - self.weight2 >> RATE
        self.weight1 += hit1 * RIGHT - self.weight1 >> RATE
        self.follows2[self.slot2] = ids
        self.follows1[self.slot1] = ids
        self.slot1 = (ids & SLOTS - 1) + self.lane
        self.slot2 = (ids + self.last & SLOTS - 1) + self.lane
        self.last = ids * 37

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Move on the intervals that have become smaller than a word; returns them and the word each has settled.

        An interval that reaches into the next word is cut short where that begins.
        """
        at = np.flatnonzero(self.size <= MASK)
        low, size = self.low[at], self.size[at]
        left = MASK - (low & MASK) + U(1)
        self.low[at], self.size[at] = low << WORD, np.minimum(size, left) << WORD
        return at, low >> WORD


def encode(ids: np.ndarray, parts: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The coded blocks of ``ids`` (uint32) under the ``shares`` of the segment, and the CRC-32 of each block's ids."""
    blocks, steps = -(-len(ids) // BLOCK), min(len(ids), BLOCK)
    checks = [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    table = np.full(blocks * steps, parts.argmax())
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    starts, parts = (parts.cumsum() - parts).astype(U), parts.astype(U)
    state, words, used = _Blocks(blocks), np.zeros((blocks, steps + 3), "<u4"), np.zeros(blocks, np.int64)
    for now in table:
        guess2, guess1, _, end2, end1 = state.guesses()
        hit2 = now == guess2
        hit1 = now == guess1
        piece = state.size - end1 >> U(SHARE_BITS)
        first = np.where(hit1, end2, end1 + piece * starts.take(now))
        size = np.where(hit1, end1 - end2, piece * parts.take(now))
        state.low += np.where(hit2, U(0), first)
        state.size = np.where(hit2, end2, size)
        state.learn(now, hit2, hit1)
        at, settled = state.settle()
        words[at, used[at]] = settled
        used[at] += 1
    row = np.arange(blocks)
    words[row, used], words[row, used + 1] = state.low >> WORD, state.low & MASK
    return [w[:n + 2].tobytes() for w, n in zip(words, used)], checks


def decode(coded: list[bytes], checks: list[int], count: int, parts: np.ndarray) -> np.ndarray:
    """The ``count`` ids of all blocks; raises ValueError if a block doesn't match its checksum."""
    blocks, steps = len(coded), min(count, BLOCK)
    words = np.zeros((blocks, max(map(len, coded), default=0) // 4 + 2), U)
    for row, data in zip(words, coded):
        row[:len(data) // 4] = np.frombuffer(data, "<u4")
    owner = np.repeat(np.arange(IDS, dtype=np.uint16), parts)
    starts, parts = (parts.cumsum() - parts).astype(U), parts.astype(U)
    state, used, last = _Blocks(blocks), np.full(blocks, 2), words.shape[1] - 1
    above = words[:, 0] << WORD | words[:, 1]  # how far the code lies above the interval's start
    table = np.zeros((steps, blocks), np.int64)
    for i in range(steps):
        guess2, guess1, _, end2, end1 = state.guesses()
        hit2 = above < end2
        near = above < end1
        piece = state.size - end1 >> U(SHARE_BITS)
        part = np.where(near, U(0), above - end1) // np.maximum(piece, U(1))
        now = owner.take(part.view(np.int64), mode="clip")
        now = np.where(hit2, guess2, np.where(near, guess1, now))
        first = np.where(near, end2, end1 + piece * starts.take(now))
        size = np.where(near, end1 - end2, piece * parts.take(now))
        first = np.where(hit2, U(0), first)
        above -= first
        state.low += first
        state.size = np.where(hit2, end2, size)
        table[i] = now
        state.learn(now, hit2, now == guess1)
        at, _ = state.settle()
        above[at] = above[at] << WORD | words[at, np.minimum(used[at], last)]
        used[at] += 1
    ids = table.T.reshape(-1)[:count].astype("<u4")
    for i, check in enumerate(checks):
        if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].tobytes()) != check:
            raise ValueError(f"block {i} doesn't match its checksum")
    return ids
