"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A text column is one flat byte buffer with row offsets. Word borders are found
on that buffer and every word is hashed from running sums, so a batch costs a
few numpy passes over its bytes. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK = 1 << 19
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that belong to words: all but blanks, or letters and digits (any byte of a non-ASCII letter).
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat UTF-8 bytes of a text column and its row offsets (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def text_slices(column: pa.Array, size: int = 1 << 20, cut: bool = True) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """A text column in parts of about ``size`` bytes, with the row of each text.

    With ``cut``, longer texts are cut after line ends, so that work on lines needs memory for one
    part only; a line that is longer stays whole.
    """
    flat, rows = text_bytes(column)
    cuts: list[int] = []
    parts = np.ones(len(rows) - 1, np.int64)
    for row in np.flatnonzero(np.diff(rows) > size) if cut else ():
        at, end = int(rows[row]) + size, int(rows[row + 1])
        while at < end:
            found = np.flatnonzero(flat[at:at + size] == 10)
            at += int(found[0]) + 1 if len(found) else size
            if len(found) and at < end:
                cuts.append(at)
                parts[row] += 1
                at += size
    bounds = np.sort(np.concatenate([rows, np.array(cuts, rows.dtype)]))
    owner = np.repeat(np.arange(len(rows) - 1), parts)
    i = 0
    while i < len(owner):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        offsets = pa.py_buffer(np.ascontiguousarray(bounds[i:j + 1] - bounds[i], np.int64))
        data = pa.py_buffer(flat[bounds[i]:bounds[j]])
        yield pa.Array.from_buffers(pa.large_string(), j - i, [None, offsets, data]), owner[i:j]
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        n = max(n + 1, _CHUNK + 1)
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def word_spans(flat: np.ndarray, rows: np.ndarray, member: np.ndarray):
    """Start and end byte of every word, and the index of each row's first word.

    ``member`` says for each byte value whether it belongs to words. Words
    never cross rows.
    """
    inside = member[flat]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = rows[:-1][rows[1:] > rows[:-1]]
    ends = rows[1:][rows[1:] > rows[:-1]] - 1
    first[full] = inside[full]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def hash_spans(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _CHUNK, "right")))
        up, down = _power_table(int(ends[j - 1] - base))
        sums = np.zeros(ends[j - 1] - base + 1, np.uint64)
        part = flat[base:ends[j - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[:len(part)]
        np.cumsum(part, out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def word_hashes(column: pa.Array, member: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the index of each row's first word."""
    flat, rows = text_bytes(column)
    flat = LOWER[flat]
    starts, ends, words = word_spans(flat, rows, member)
    return hash_spans(flat, starts, ends), words
