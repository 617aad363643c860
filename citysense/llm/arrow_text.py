"""Vectorised access to the texts of an Arrow batch.

An Arrow string column keeps all texts of a batch in one byte buffer. The helpers here
find words and hash them with array operations over that buffer, so a text costs a few
nanoseconds per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A word ends at the space or at one of the bytes 0x09 to 0x0D.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z folded to a-z; other letters stay as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN = 1 << 16
_powers: dict[str, np.ndarray] = {}


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `limit` bytes of text, or one longer row."""
    data, offsets = buffer(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the rows' offsets into them; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    offsets = np.zeros(1, np.int64)
    if len(column):
        offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
        offsets = offsets.astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every row the place of its first word
    (with one more entry for the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    inside = ~_SPACE[data]
    joined = np.empty(len(data), bool)
    joined[0] = False
    np.logical_and(inside[1:], inside[:-1], out=joined[1:])
    joined[full] = False
    starts = np.flatnonzero(inside & ~joined)
    last = np.empty(len(data), bool)
    last[-1] = True
    np.logical_not(joined[1:], out=last[:-1])
    ends = np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < size:
        n = max(_SPAN, 1 << int(size - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (ascending, not overlapping).

    It is a polynomial over the bytes: sums over a stretch of text give every span in it
    at once. Stretches are cut at span starts, so their length is bounded by the longest span.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        stop = max(int(np.searchsorted(ends, low + _SPAN, side="right")), first + 1)
        high = ends[stop - 1]
        up, down = _tables(int(high - low) + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=total[1:])
        s, e = starts[first:stop] - low, ends[first:stop] - low
        out[first:stop] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        first = stop
    return mix(out + np.uint64(seed))
