"""Whole-column text work on Arrow batches: words and word shingles as 64-bit hashes.

A text column of an Arrow batch is one block of UTF-8 bytes with row offsets.
The functions here walk that block with numpy, a bounded slice of rows at a
time, so a task's memory follows the longest text and not the batch.

Words are runs of anything but the ASCII white space ``0x20, 0x09-0x0D``;
A-Z count as a-z. Equal words have equal hashes on every machine and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

#: A slice holds at most 2**10 rows, so that a row number and 54 bits of a hash fit in one integer.
_ROW_BITS = np.uint64(10)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """One odd random value per byte, equal for both cases of a letter, zero for white space."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


def _letter_values() -> np.ndarray:
    """The same values for letters alone; bytes of characters beyond ASCII count as letters."""
    values = _byte_values()
    ascii_letters = np.isin(np.arange(0x80), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
    values[:0x80][~ascii_letters] = 0
    return values


_VALUES = _byte_values()
LETTERS = _letter_values()
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n-1 modulo 2**64; the longest array asked for is kept up to one slice."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1), base, dtype=np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if n <= 2 * SLICE_BYTES:
            _POWERS[base] = kept
    return kept[:n]


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes, and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of whole rows of about ``most`` bytes; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    block = column.buffers()[2]
    data = np.frombuffer(block, dtype=np.uint8) if block is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, first + (1 << int(_ROW_BITS)), max(first + 1, last))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Hash and first byte of each word of a slice, and per row the range of its words."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def words(part: TextSlice, alphabet: np.ndarray = _VALUES) -> Words:
    """The words of every row of a slice, in order; ``LETTERS`` as alphabet gives runs of letters."""
    n = len(part.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, np.zeros(len(part.offsets), np.int64))
    values = alphabet[part.data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = part.offsets[:-1]
    heads = heads[heads < n]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, part.offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, bounds)
    sums = np.add.reduceat(values * _powers(_BASE, n), starts)
    return Words(mix(sums * _powers(_BASE_INVERSE, n)[starts]), starts, bounds)


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every distinct run of ``size`` words of each row, sorted by row.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    hashes, bounds = found.hashes, found.bounds
    rows = len(bounds) - 1
    counts = np.diff(bounds)
    weights = mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    total = len(hashes)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    summed = np.zeros(max(0, total - size + 1), np.uint64)
    for k in range(size):
        summed += hashes[k : k + len(summed)] * weights[k]
    full = np.maximum(counts - size + 1, 0)
    row_of = np.repeat(np.arange(rows), full)
    at = np.arange(len(row_of)) - np.repeat(np.cumsum(full) - full, full)
    out = summed[bounds[:-1][row_of] + at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = counts[short].astype(np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] += hashes[bounds[short[has]] + k] * weights[k]
        row_of = np.concatenate([row_of, short])
        out = np.concatenate([out, extra])
    tagged = np.unique((row_of.astype(np.uint64) << (np.uint64(64) - _ROW_BITS)) | (mix(out) >> _ROW_BITS))
    return (tagged >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), tagged << _ROW_BITS
