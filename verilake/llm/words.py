"""Text columns as flat numpy arrays: byte buffers, word bounds and word hashes.

Spark hands a task its rows as Arrow batches. These helpers cut a batch into slices of a few
megabytes, view the slice's text as one byte array, and find and hash words without a Python
loop over them. Words are runs of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# For work that takes some 50 bytes of arrays or more for each byte of text.
SHORT_SLICE_BYTES = 1 << 19
_PAD = 8
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LONG_WORD = 64


class Text(NamedTuple):
    """``data``: the UTF-8 bytes of all rows, one after another, then zeros as padding.
    ``bounds``: where each row begins, and the end of the last."""

    data: np.ndarray
    bounds: np.ndarray

    def row(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


class Words(NamedTuple):
    """Byte bounds of every word of a slice, and ``rows``: the first word of each row, and the end."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows whose text is about ``limit`` bytes; a longer row stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - 1).clip(0) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_of(column: pa.Array) -> Text:
    """A string column's bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.zeros(offsets[-1] - offsets[0] + _PAD, dtype=np.uint8)
    if len(data) > _PAD:
        data[:-_PAD] = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return Text(data, offsets - offsets[0])


def words_of(text: Text) -> Words:
    """The words of every row; a word never crosses rows."""
    inside = ~_WHITE[text.data[:-_PAD]]
    fresh = np.zeros(len(inside) + 1, dtype=bool)
    fresh[text.bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    stops = inside
    stops[:-1] &= ~inside[1:] | fresh[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, text.bounds))


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """One 64-bit hash from two; the order of the arguments matters."""
    with np.errstate(over="ignore"):
        h = (a ^ (a >> np.uint64(32))) * _M1 + b
        h = (h ^ (h >> np.uint64(29))) * _M2
        return h ^ (h >> np.uint64(32))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    view = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64), _M2)
    todo = np.flatnonzero(lengths <= _LONG_WORD) if len(lengths) and lengths.max() > _LONG_WORD else None
    at, left = (starts, lengths) if todo is None else (starts[todo], lengths[todo])
    while len(at):
        chunk = view[at] & _KEEP[np.minimum(left, 8)]
        if todo is None:
            out = mix(out, chunk)
        else:
            out[todo] = mix(out[todo], chunk)
        more = np.flatnonzero(left > 8)
        todo = more if todo is None else todo[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


class RangeHashes:
    """64-bit hashes of any ranges of one sequence of 64-bit values, from the prefixes of a polynomial."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        with np.errstate(over="ignore"):
            self._down = self._powers(len(values), pow(base, -1, 1 << 64))
            self._prefix = np.zeros(len(values) + 1, dtype=np.uint64)
            np.cumsum(values * self._powers(len(values), base)[:-1], dtype=np.uint64, out=self._prefix[1:])

    @staticmethod
    def _powers(n: int, base: int) -> np.ndarray:
        powers = np.full(n + 1, base, dtype=np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._prefix[ends] - self._prefix[starts]) * self._down[starts], (ends - starts).astype(np.uint64))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case and everything else unchanged."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    return out


def segment_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over consecutive segments, empty ones included."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counts[i] - 1 for each i, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Marks which of ``n`` units lie in any of the ranges."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of the ranges, one after another."""
    sizes = ends - starts
    return data[np.repeat(starts, sizes) + within(sizes)]
