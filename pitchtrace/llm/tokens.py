"""Fast encoding with a public tokenizer: each word is encoded once and looked up from then on.

The supported tokenizers split a text before they merge, and never join what stands before a run of blanks with
what follows. A text may therefore be cut before each run of blanks, and the ids of the pieces, one after the
other, are the ids of the text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

PIECE = re.compile(r"\s*\S+|\s+")
RUNS = ("  ", "\n\n", " \n", "\n ")
OTHER_BLANKS = "\t\r\v\f\x1c\x1d\x1e\x1f"
OTHER_BLANK = re.compile(r"[^\S \n]")
CUT = "\0"
BYTE_SPACE = "\u0120"  # how byte-level vocabularies write a space
SIGNS = ".,!?:;"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file in ``folder`` or the folder that TOKENIZER_DIR names.

    Jobs read it on the driver and send it with the task, so executors need no copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def pieces(text: str) -> list[str]:
    """``text`` cut before each run of blanks; quickly if all of them are single spaces or line ends."""
    if (any(map(text.__contains__, (CUT, *RUNS, *OTHER_BLANKS)))
            or not text.isascii() and OTHER_BLANK.search(text)):
        return PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split(CUT)


class _Numbered(dict):
    """Gives each new piece the next number and remembers it in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class WordEncoder:
    """Encodes texts piece by piece with a cache of at most about ``max_pieces`` pieces.

    ``known`` lists pieces with their numbers of ids. An encoder that is given them can count, not encode.
    """

    def __init__(self, definition: str, max_pieces: int = 1_000_000,
                 known: tuple[list[str], np.ndarray] | None = None) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_str(definition)
        self.max_pieces, self.known = max_pieces, known
        self.suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.edge = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that begin with a space, or end a word
        for token, number in self.tokenizer.get_vocab().items():
            self.edge[number] = token.endswith(self.suffix) if self.suffix else token.startswith(BYTE_SPACE)
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.used = 0
        if self.known:
            words, lengths = self.known
            self.numbers.update(zip(words, range(len(words))))
            self.lengths = np.concatenate([lengths, self.lengths])

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        known = len(self.numbers) - len(new)
        for i in range(0, len(new), 4096):
            ids, sizes = self._encode_pieces(new[i:i + 4096])
            here = slice(known + i, known + i + len(sizes))
            self.lengths = _room(self.lengths, here.stop)
            self.starts = _room(self.starts, here.stop)
            self.ids = _room(self.ids, self.used + len(ids))
            self.lengths[here], self.starts[here] = sizes, self.used + sizes.cumsum() - sizes
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)

    def _encode_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and how many each has. Plain words are encoded as one text, which is much faster."""
        marks = np.array(self._marks(new), np.int64)
        text = "".join(map(new.__getitem__, np.flatnonzero(marks).tolist()))
        found = [np.array(self._batch([text])[0], np.uint32)]
        at = np.flatnonzero(self.edge[found[0]])
        if len(at) != marks.sum():  # the tokenizer splits one of the words further, so the cuts aren't known
            marks[:], found = 0, []
        plain, rest = np.flatnonzero(marks), np.flatnonzero(marks == 0)
        sizes = np.zeros(len(new), np.int64)
        if len(plain):
            if self.suffix:
                sizes[plain] = np.diff(at[marks[plain].cumsum() - 1], prepend=-1)
            else:
                sizes[plain] = np.diff(at, append=len(found[0]))
        others = self._batch([new[i] for i in rest.tolist()])
        sizes[rest] = [len(ids) for ids in others]
        found.append(np.fromiter(chain.from_iterable(others), np.uint32, int(sizes[rest].sum())))
        order = np.concatenate([plain, rest])
        sizes_there = sizes[order]
        starts = np.empty(len(new), np.int64)
        starts[order] = sizes_there.cumsum() - sizes_there
        return np.concatenate(found)[_runs(starts, sizes)], sizes

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _marks(self, new: list[str]) -> list[int]:
        """How many ids of each plain word carry the mark of a word's edge; 0 if the piece isn't one.

        With word ends, letters and one closing sign after them end one word each. Otherwise the only space of
        the piece, its first character, marks its first id.
        """
        if not self.suffix:
            return [p[:1] == " " and p.count(" ") == 1 and not p[-1].isspace() for p in new]
        return [p[:1] == " " and (_one_word(p[1:]) or 2 * (p[-1] in SIGNS and _one_word(p[1:-1]))) for p in new]

    def _look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > self.max_pieces:
            self._forget()
        cut = [pieces(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        self._learn()
        return numbers, sizes

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of ids of each text; null counts as empty."""
        numbers, sizes = self._look_up(texts)
        return _sums(self.lengths[numbers], sizes)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts in one array, and how many each text has."""
        numbers, sizes = self._look_up(texts)
        lengths = self.lengths[numbers]
        return self.ids[_runs(self.starts[numbers], lengths)], _sums(lengths, sizes)


def _one_word(text: str) -> bool:
    """Whether ``text`` is all letters and stays so when a tokenizer composes it and puts it in lower case.

    A capital I with a dot, or an Indic letter with a nukta, becomes a letter and a mark, which ends the word early.
    """
    return text.isalpha() and (text.isascii() or normalize("NFC", text).lower().isalpha())


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one run after the other."""
    at = np.repeat(starts - lengths.cumsum() + lengths, lengths)
    at += np.arange(len(at))
    return at


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, len(array)), array.dtype)])


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``sizes`` values."""
    total = np.concatenate(([0], values.cumsum()))
    ends = sizes.cumsum()
    return total[ends] - total[ends - sizes]


@lru_cache(maxsize=2)
def word_encoder(definition: str, max_pieces: int = 1_000_000) -> WordEncoder:
    """The encoder of this Python worker, which keeps its cache from task to task."""
    return WordEncoder(definition, max_pieces)


def text_groups(texts: list[str | None], most: int = 4_000_000):
    """Consecutive slices of ``texts`` of about ``most`` characters, or one text if it is longer."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]
