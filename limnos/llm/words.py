"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on whole columns at once, in
slices of bounded size, so a task needs a few times its largest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_BYTE_VALUES = _BYTE_VALUES.copy()
_FOLDED_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C13 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive rows; row i has the words from bounds[i] to bounds[i + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one map."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, length: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if length <= 2 * SLICE_BYTES:
            _POWERS[base] = known
    return known


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def split_words(column: pa.Array) -> Iterator[Words]:
    """Find the words of a string column, some rows at a time.

    A slice holds rows of about SLICE_BYTES together, or one longer row. Null and
    empty rows have no words.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        edges = offsets[row : end + 1] - offsets[row]
        solid = ~((part == 32) | ((part >= 9) & (part <= 13)))
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        inner = edges[(edges > 0) & (edges < len(part))]
        begins[inner] = solid[inner]
        stops[inner - 1] = solid[inner - 1]
        starts = np.flatnonzero(begins)
        yield Words(row, part, edges, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, edges))
        row = end


def hash_words(words: Words, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each word; with fold_case, A-Z count as a-z."""
    values = _FOLDED_BYTE_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(words.starts), dtype=np.uint64)
    first = 0
    while first < len(out):
        begin = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, begin + SLICE_BYTES, "right")))
        length = int(words.ends[last - 1] - begin)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(values[words.data[begin : begin + length]] * _powers(_BASE, length + 1)[:length], out=sums[1:])
        starts, ends = words.starts[first:last] - begin, words.ends[first:last] - begin
        out[first:last] = (sums[ends] - sums[starts]) * _powers(_INVERSE, length + 1)[starts]
        first = last
    return mix(out)
