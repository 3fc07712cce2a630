"""Word shingle hashes of texts, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True
_POSITION_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a byte string."""
    solid = np.concatenate(([False], ~_IS_GAP[data], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    # Eight bytes at a time: each 8-byte block of a word is one number.
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    hashes = mixed((ends - starts).astype(np.uint64) * _ODD)
    at, live = starts.copy(), np.arange(len(starts))
    blocks = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    while len(live):
        value = np.ascontiguousarray(blocks[at]).view(np.uint64)[:, 0]
        left = ends[live] - at
        cut = np.uint64(8) * np.maximum(8 - left, 0).astype(np.uint64)
        value = (value << cut) >> cut
        hashes[live] = mixed(hashes[live] * _ODD + value)
        more = left > 8
        live, at = live[more], at[more] + 8
    return starts, ends, hashes


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, A-Z lower-cased, and where each text's words start.

    The second array has one more entry than there are texts.
    """
    encoded = [(t or "").encode().translate(_LOWER) for t in texts]
    bounds = np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)))
    starts, _, words = hashed_words(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8))
    return words, np.searchsorted(starts, bounds)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its five-word shingles.

    Letters A-Z are lower-cased. A text with fewer words has its whole word
    sequence as its one shingle; a null or blank text has none.
    """
    words, first = word_hashes(texts)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled += words[k:k + n] * _POSITION_FACTORS[k]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(rolled[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = (words[a:b] * _POSITION_FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([short], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
