"""Words and hashes shared by the text operators.

Words are runs of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
what ``bytes.split()`` returns; they are never decoded.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xBF58476D1CE4E5B9)
_C = np.uint64(0x94D049BB133111EB)


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * _B
    h = (h ^ (h >> np.uint64(27))) * _C
    return h ^ (h >> np.uint64(31))


_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LONG = 1 << 21


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _A))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and where it ends."""
    white = np.ones(len(text) + 2, bool)
    white[1:-1] = _WHITE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(white[1:] != white[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, mixed with its length."""
    if not text:
        return np.empty(0, np.uint64)
    if len(text) > _LONG:  # in parts, for the memory's sake
        words = text.split()
        parts = [b" ".join(words[at : at + 100_000]) for at in range(0, len(words), 100_000)]
        if len(parts) > 1:
            return np.concatenate([word_hashes(part) for part in parts])
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.empty(0, np.uint64)
    size = ends - starts
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    longest = int(size.max())
    powers = _powers(1 << max(10, longest.bit_length()))
    letters = np.frombuffer(text, np.uint8)[inside + np.repeat(starts, size)]
    sums = np.add.reduceat(_BYTES[letters] * powers[inside], np.cumsum(size) - size)
    return mix(sums + size.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _A
        out += hashes[i : i + n]
    return mix(out)


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of windows of ``2 * size`` from those of windows of ``size``."""
    return mix(hashes[:-size] * _A + hashes[size:]) if len(hashes) > size else hashes[:0]


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's ``long``."""
    return hashes.view(np.int64)
