"""Word shingles of many texts at once, as sorted sets of 64-bit hashes.

Words are runs of characters other than space and the control characters 9 to
13, with A-Z lower-cased.  All words of a batch of texts are hashed in a few numpy
passes over its UTF-8 bytes: a word's hash is a difference of prefix sums, and a
shingle's hash mixes the hashes of its words in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RNG = np.random.default_rng(20240229)
#: One random odd number per byte value; upper-case letters share that of their lower-case form.
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
#: Bytes between words: white space, or everything but letters, digits and non-ASCII characters.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = ~np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers; tables are kept by powers of two."""
    return _power_table(int(base), 1 << max(16, n.bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the 64-bit murmur finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str], gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text the index of its first word (one entry more than texts)."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, dtype=np.int64)
    gap = gaps[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    starts, stops = edge[0::2], edge[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers(_STEP, len(data)), out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * powers(_UNSTEP, len(data))[starts])
    return words, np.concatenate([[0], np.searchsorted(starts, ends)])


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words."""
    grams = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size if len(grams) else 0):
        grams = grams * _STEP + words[k : len(words) - size + 1 + k]
    return mix(grams)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams of ``size`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, first = word_hashes(texts)
    grams = ngrams(words, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            s = np.sort(grams[a : b - size + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * _STEP + w
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
