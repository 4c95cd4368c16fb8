"""Vectorised 64-bit hashes of words and of runs of words, computed per Arrow column.

A run's hash is a difference of prefix sums of a polynomial over its elements,
so every window of a text costs the same few array operations whatever its
length.  The same text has the same hashes in every task and session.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Hashes of all words of a column; document ``i`` has ``starts[i]:starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of ``values[begin:end]`` for each range."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; a null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word (a run of bytes other than ASCII white space) of a string column."""
    raw, offsets = column_bytes(texts)
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_IS_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = _range_sums(_BYTES[_LOWER[raw] if lower else raw], begin, end)
    return Words(hashes, np.searchsorted(begin, offsets))


def windows(found: Words, size: int, short: bool = False) -> Words:
    """Hash every run of ``size`` consecutive words of each document.

    With ``short``, a document that has words but fewer than ``size`` gives its
    whole word sequence as one run; otherwise it gives none.
    """
    counts = np.diff(found.starts)
    n = np.maximum(counts - size + 1, 0)
    if short:
        n = np.where((counts > 0) & (n == 0), 1, n)
    starts = np.zeros(len(n) + 1, np.int64)
    np.cumsum(n, out=starts[1:])
    begin = np.arange(starts[-1]) + np.repeat(found.starts[:-1] - starts[:-1], n)
    end = np.minimum(begin + size, np.repeat(found.starts[1:], n))
    return Words(_range_sums(found.hashes, begin, end), starts)
