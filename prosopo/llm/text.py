"""Words of a text column as numpy arrays, for use inside Arrow tasks.

A word is a run of characters other than the space and the control characters tab to
carriage return. These separators are single bytes in UTF-8, so texts are handled as
bytes. Letters A-Z count as a-z; no other character is folded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_LETTERS = np.random.PCG64(20).random_raw(256)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, to bound memory.

    A row is never cut: a longer text makes a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row begins (one entry more than rows);
    null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[rows[0]:rows[-1]]
    return data, rows - rows[0]


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the index of each row's first word."""
    inside = ~_SEPARATOR[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[rows[:-1][rows[:-1] < len(data)]] = False
    after[rows[1:][rows[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factor = _BASE if name == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, _PIECE), factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, letters A-Z as a-z. Spans are in order and disjoint.

    The hash is a polynomial of the span's bytes, read off running sums over pieces of
    about a megabyte."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _PIECE, "right")))
        piece = _LETTERS[data[first:ends[j - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _power("up", len(piece))[:len(piece)], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * _power("down", len(piece))[a]
        i = j
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each row's first word (one entry more than rows)."""
    data, rows = utf8(column)
    starts, ends, first = word_bounds(data, rows)
    return hash_spans(data, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, with repeats, and each row's first.

    A row with fewer words has one shingle, its whole sequence; a row without words has none."""
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    out = np.empty(begin[-1], np.uint64)
    full = np.repeat(counts >= size, n)
    if full.any():
        runs = words[:len(words) - size + 1].copy()
        for j in range(1, size):
            runs = runs * _MULTIPLIER + words[j:len(words) - size + 1 + j]
        at = np.arange(len(out)) + np.repeat(first[:-1] - begin[:-1], n)
        out[full] = runs[at[full]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[row])
        for word in words[first[row]:first[row + 1]].tolist():
            value = (value * int(_MULTIPLIER) + word) % (1 << 64)
        out[begin[row]] = value
    return mix(out), begin
