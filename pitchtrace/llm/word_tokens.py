"""Fast encoding with a tokenizer that drops white space, puts text in lower case and marks the ends of words.

White space separates words for good, so a text's ids are those of its words, and each word is encoded once. New words of
plain letters, alone or before a closing sign, skip the tokenizer's own normalisation, which takes most of its time.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import chain, count, islice
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from pitchtrace.llm.tokens import _room, _runs, _sums

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
COMBINING = (b"\xcc", b"\xcd")  # first bytes of marks that may join a capital letter, but not a small one, or the reverse
SPECIAL = b"<|"
SIGNS = ".,!?:;"
# Latin, Greek, Cyrillic and Armenian, where what counts as a letter doesn't change any more. The last entry stands for all others.
LETTERS = np.array([*(chr(i).isalpha() for i in range(0x58f)), False])
IS_SIGN = np.isin(np.arange(0x590), [ord(s) for s in SIGNS])
CHUNK = 4096


class LetterEncoder:
    """Encodes texts word by word; of more than about ``max_words`` words, it forgets those used once."""

    def __init__(self, tokenizer: Tokenizer, max_words: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer, self.max_words = tokenizer, max_words
        self.letters = Tokenizer(tokenizer.model)  # the same vocabulary without normalisation
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends[number] = token.endswith(tokenizer.model.end_of_word_suffix)
        shown = ByteLevel(add_prefix_space=False, use_regex=False)  # how the vocabulary writes bytes beyond ASCII
        self.shown = {byte: char for c in map(chr, range(0x80, len(LETTERS)))
                      for byte, char in zip(c.encode(), shown.pre_tokenize_str(c)[0][0])}
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.known = 0
        self.ids, self.starts, self.lengths, self.uses = (np.zeros(1 << 16, t) for t in (np.uint32, np.int64, np.int64, np.int64))
        self.used = 0

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts in one array, and how many each text has. Null counts as empty."""
        if len(self.numbers) > self.max_words:
            self._forget()
        words = [self._words((t or "").encode()) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        self._learn()
        self.uses[:len(self.numbers)] += np.bincount(numbers, minlength=len(self.numbers))
        lengths = self.lengths[numbers]
        return self.ids[_runs(self.starts[numbers], lengths)], _sums(lengths, sizes)

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        """Words between ASCII blanks, in lower case unless that could change what a mark or special token means."""
        if any(map(text.__contains__, (SPECIAL, *COMBINING))):
            return text.split()
        return text.translate(LOWER).split()

    def _forget(self) -> None:
        """Keep the words that were used twice, at most half of all that fit, the most used first."""
        uses = self.uses[:len(self.numbers)]
        kept = np.flatnonzero(uses > 1)
        if len(kept) > self.max_words // 2:
            kept = np.sort(kept[np.argpartition(-uses[kept], self.max_words // 2)[:self.max_words // 2]])
        words, lengths = list(self.numbers), self.lengths[kept]
        ids = self.ids[_runs(self.starts[kept], lengths)]
        self.numbers = defaultdict(count(len(kept)).__next__, zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        self.known = len(kept)
        self.ids, self.used, self.lengths, self.starts = ids, len(ids), lengths, lengths.cumsum() - lengths
        self.uses = np.zeros(len(kept), np.int64)

    def _learn(self) -> None:
        new = list(islice(reversed(self.numbers), len(self.numbers) - self.known))[::-1]
        first, self.known = self.known, len(self.numbers)
        self.lengths, self.starts, self.uses = (_room(a, self.known) for a in (self.lengths, self.starts, self.uses))
        for i in range(0, len(new), CHUNK):
            self._learn_some(first + i, new[i:i + CHUNK])

    def _learn_some(self, first: int, new: list[bytes]) -> None:
        """Encode words of letters, alone or with a closing sign, as one text without normalising it again; all others one by one."""
        lines = b"\n".join([*new, b""]).decode()
        small = normalize("NFC", lines).replace("Σ", "σ").lower()  # a last sigma is no exception to the tokenizer
        codes = np.minimum(np.frombuffer(small.encode("utf-32-le"), np.uint32), len(LETTERS) - 1)
        ends = np.flatnonzero(codes == ord("\n"))
        sizes, letters = np.diff(ends, prepend=-1) - 1, np.diff(LETTERS[codes].cumsum()[ends], prepend=0)
        signed = IS_SIGN[codes[ends - 1]] & (letters == sizes - 1) & (letters > 0)
        plain = (letters == sizes) | signed
        words = small.split("\n")
        for i in np.flatnonzero(signed).tolist():
            words[i] = f"{words[i][:-1]} {words[i][-1]}"
        at = np.flatnonzero(plain)
        if len(at):
            text = " ".join(map(words.__getitem__, at.tolist()))
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(self.shown)
            ids = np.array(self.letters.encode(text, add_special_tokens=False).ids, np.uint32)
            self._keep(first + at, ids, np.diff(np.flatnonzero(self.ends[ids])[(1 + signed[at]).cumsum() - 1], prepend=-1))
        at = np.flatnonzero(~plain)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([new[i].decode() for i in at.tolist()], add_special_tokens=False)]
        self._keep(first + at, np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)))

    def _keep(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.lengths[numbers], self.starts[numbers] = sizes, self.used + sizes.cumsum() - sizes
        self.ids = _room(self.ids, self.used + len(ids))
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
