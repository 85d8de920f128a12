"""Hashing the words of whole Arrow columns of texts at once.

The operators that compare documents by word sequences run over every word
of the corpus, so they work on the UTF-8 bytes of an Arrow text column with
numpy instead of on one Python string at a time.  A column is cut into
chunks of whole texts; each chunk yields the words' 64-bit hashes, their
byte ranges and the text they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_U = np.uint64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(29))) * _U(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> _U(32))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = self.up, self.down
        while len(up) < n:
            step = len(up)
            up = np.concatenate([up, up * _U(pow(self.base, step, 1 << 64))])
            down = np.concatenate([down, down * _U(pow(self.inverse, step, 1 << 64))])
        if len(up) <= 2 * CHUNK_BYTES:  # longer ones serve a single long text and aren't kept
            self.up, self.down = up, down
        return up[:n], down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers = _WORDS) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair; equal ranges hash alike wherever they stand."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a chunk of texts, in order.

    ``first`` is the column position of the chunk's first text and ``texts``
    the number of texts; ``text_of[i]`` (from 0) is the text of word ``i``,
    ``bounds[t]:bounds[t + 1]`` are the words of text ``t``.
    """

    first: int
    texts: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one text, and the runs' hashes."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        at = np.flatnonzero(self.text_of[:n] == self.text_of[size - 1 :])
        return at, range_hashes(self.hashes, at, at + size)


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of a column in pieces of about CHUNK_BYTES: the position of
    the first text, the bytes, and the texts' offsets in them.  NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, side="right")) - 1)
        yield lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a text column (runs of characters other than ASCII white
    space), chunk by chunk; ``lower`` folds A-Z first."""
    for first, data, offsets in chunks(texts):
        if lower:
            data = _LOWER[data]
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(_GAP[data], out=inside[1 : n + 1])
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        bounds = np.searchsorted(starts, offsets)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        hashes = range_hashes(_BYTE_VALUES[data], starts, ends, _BYTES)
        yield Words(first, len(offsets) - 1, data, hashes, starts, ends, text_of, bounds)
