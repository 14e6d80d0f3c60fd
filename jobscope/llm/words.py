"""Words of whole texts as NumPy arrays, for code that runs inside Arrow tasks.

A text is cut into maximal runs of word bytes, and each word gets a 64-bit
hash. Everything is vectorised over a slice of a batch, so the memory of a task
depends on the slice and on the longest single text, never on the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task turns into words at a time; a longer text comes alone.
SLICE_BYTES = 2 << 20
#: Bytes whose hash terms are held in memory at once while a slice is hashed.
_STEP = 1 << 16

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32

#: Everything but ASCII white space (space, tab, newline, VT, FF, CR).
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[65:91] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACES = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """The words of several texts: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text within the slice."""
        return np.repeat(np.arange(len(self)), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        """The words at the positions ``chosen`` as strings."""
        offsets = np.concatenate([[0], np.cumsum(self.ends[chosen] - self.starts[chosen])])
        place = np.arange(offsets[-1]) + np.repeat(self.starts[chosen] - offsets[:-1], np.diff(offsets))
        return pa.LargeStringArray.from_buffers(
            len(chosen), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[place])).cast(pa.string())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its values; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool, kind: np.ndarray = SPACED) -> Words:
    """Cut each text of ``column`` into runs of ``kind`` bytes; A-Z become a-z if ``lower``."""
    raw, offsets = text_bytes(column)
    data = _UPPER.take(raw) if lower else raw
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind.take(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _STEP)))
        a, b = starts[at], ends[to - 1]
        lengths = ends[at:to] - starts[at:to]
        ahead = np.cumsum(lengths) - lengths
        place = np.arange(ahead[-1] + lengths[-1]) - np.repeat(ahead, lengths)
        terms = np.compress(inside[a:b], data[a:b]).astype(np.uint64)
        terms += np.uint64(1)
        if lengths.max() > 4096:
            terms *= ((place >> 12) * 2 + 1).astype(np.uint64)
            place &= 4095
        terms *= _PLACES.take(place)
        hashes[at:to] = np.add.reduceat(terms, ahead)
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), data, starts, ends)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the position where each starts."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    ends = np.repeat(words.offsets[1:], words.counts)
    at = np.flatnonzero(np.arange(n) + size <= ends)
    # Terms h[i] * base**i give every run as a difference of two prefix sums,
    # brought back to a common scale by the inverse power.
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(n, base, dtype=np.uint64))
    inverse = np.cumprod(np.full(n, pow(base, -1, 1 << 64), dtype=np.uint64))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers, out=total[1:])
    return mix((total[at + size] - total[at]) * inverse[at]), at


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about :data:`SLICE_BYTES` of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to
