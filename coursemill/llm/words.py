"""Word hashing on whole Arrow columns of text, without a Python object per word.

A word is a run of bytes other than the six ASCII white-space characters.  All functions work on
slices of a column (about a megabyte of text each), so memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C17 | 3
_PLACES = (_rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column: UTF-8 bytes and each row's borders in them."""

    first: int
    last: int
    data: np.ndarray
    borders: np.ndarray


class Words(NamedTuple):
    """One entry per word of a slice; ``borders[i]:borders[i + 1]`` are the words of its row i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    borders: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of rows of about ``slice_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(borders, borders[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, data[borders[first]:borders[last]], borders[first:last + 1] - borders[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _step_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        both = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        if size > 8 * SLICE_BYTES:  # a single very long text: not worth keeping
            return both[0], both[1]
        _powers = (both[0], both[1])
    return _powers


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of the bytes from each start to its end; A-Z count as a-z if ``lower``."""
    powers, inverse = _step_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _BYTE_VALUES)[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def words_of(text: TextSlice, lower: bool = True) -> Words:
    """All words of a slice with their hashes."""
    data, borders = text.data, text.borders
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside[:-1]
    edges = np.zeros(len(data) + 1, bool)
    edges[borders] = True
    start = np.flatnonzero(inside & (~after | edges))
    end = np.flatnonzero(after & (~inside | edges))
    return Words(start, end, span_hashes(data, start, end, lower), np.searchsorted(start, borders))


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of five words.

    A row with fewer words has its whole word sequence as its only entry, a row without words none.
    """
    h, n = words.hash, len(words.hash)
    runs = max(0, n - SHINGLE_WORDS + 1)
    whole = np.zeros(runs, np.uint64)
    for place, factor in enumerate(_PLACES):
        whole += h[place:place + runs] * factor
    whole = mixed(whole)
    out = []
    for a, b in zip(words.borders[:-1].tolist(), words.borders[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(whole[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            out.append(mixed((h[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def running_hashes(values: np.ndarray):
    """A function that hashes any stretches ``values[start:end]`` at a cost that does not depend on their length."""
    powers, inverse = _step_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return lambda start, end: mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
