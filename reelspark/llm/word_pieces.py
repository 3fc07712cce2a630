"""Encode texts with a word-wise tokenizer, each distinct word once."""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from reelspark.llm.shingles import hashed_words

MAX_KNOWN_WORDS = 1_000_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space.

    Only words not seen before go through the tokenizer. The ids of the others are
    looked up for a whole batch at once, in a hash table of numpy arrays under
    63-bit word hashes: with a million known words, a new word is taken for one of
    them with a chance of 1 in 10^13. The table starts afresh when it holds
    ``MAX_KNOWN_WORDS``.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_file(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(1 << 16, np.uint64)  # 0 marks a free slot
        self._codes = np.zeros(1 << 16, np.int32)
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 where it is new."""
        last = np.uint64(len(self._hashes) - 1)
        slots = (words >> np.uint64(1)) & last
        held = self._hashes[slots]
        codes = np.where(held == words, self._codes[slots], -1)
        open_ = np.flatnonzero((held != words) & (held != 0))
        while len(open_):  # the slot is another word's: try the next one
            slots[open_] = (slots[open_] + np.uint64(1)) & last
            held = self._hashes[slots[open_]]
            right = held == words[open_]
            codes[open_[right]] = self._codes[slots[open_[right]]]
            open_ = open_[~right & (held != 0)]
        return codes

    def _store(self, words: np.ndarray, codes: np.ndarray) -> None:
        """Put distinct new words into free slots."""
        last = np.uint64(len(self._hashes) - 1)
        slots = (words >> np.uint64(1)) & last
        while len(words):
            free = self._hashes[slots] == 0
            self._hashes[slots[free]] = words[free]
            placed = self._hashes[slots] == words
            self._codes[slots[placed]] = codes[placed]
            words, codes, slots = words[~placed], codes[~placed], (slots[~placed] + np.uint64(1)) & last

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        known = len(self._starts) - 1
        if 2 * (known + len(words)) > len(self._hashes):
            used = self._hashes != 0
            old, codes = self._hashes[used], self._codes[used]
            size = 1 << int(2 * (known + len(words))).bit_length()
            self._hashes, self._codes = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._store(old, codes)
        self._store(words, np.arange(known, known + len(words), dtype=np.int32))
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._ids = np.concatenate((self._ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32)))
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum([len(x) for x in ids])))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry than texts)."""
        if len(self._starts) > MAX_KNOWN_WORDS:
            self._forget()
        encoded = [(t or "").encode() for t in texts]
        raw = b"\n".join([*encoded, b""])
        starts, ends, words = hashed_words(np.frombuffer(raw, np.uint8))
        words |= np.uint64(1)
        codes = self._look_up(words)
        new = np.flatnonzero(codes < 0)
        if len(new):
            distinct, first = np.unique(words[new], return_index=True)
            at = new[first]
            self._learn(distinct, [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            codes[new] = self._look_up(words[new])
        first = self._starts[codes]
        sizes = self._starts[codes + 1] - first
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])
        bounds = np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)))
        return self._ids[source], offsets[np.searchsorted(starts, bounds)]


@functools.cache
def word_encoder(tokenizer: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)
