"""Words of many texts at once, straight from Arrow's string buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z unless cased codes are asked for.  Texts are UTF-8, in which those
bytes never occur inside another character, so no text is decoded and no
Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Texts are worked on in slices of about this many bytes, which bounds the
# scratch arrays; one longer text is a slice of its own.
SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# What each byte adds to a word's hash.
CASED_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_CODES = CASED_CODES[LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, s, s^2, ... modulo 2^64 for the odd step s."""
    out = np.full(max(n, 1), _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``;
    ``starts`` and ``ends`` are their places in ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), len(column))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = LOWER_CODES, cuts: np.ndarray | None = None) -> Words:
    """Split and hash the words of the texts ``data[offsets[i]:offsets[i + 1]]``.
    Words that reach over the places ``cuts`` are cut there."""
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[1:-1] if cuts is None else np.concatenate([offsets[1:-1], cuts])
    at = cuts[cuts < len(data)]
    first[at] = solid[at]
    at = cuts[cuts > 0] - 1
    last[at] = solid[at]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lengths = ends - starts
    if len(starts):
        heads = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
        sums = np.add.reduceat(codes[data[solid]] * powers(int(lengths.max()))[place], heads)
        hashes = mix(sums + lengths.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)
