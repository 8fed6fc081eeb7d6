"""Vectorized word hashing over Arrow string columns.

Words are maximal runs of bytes outside a separator set.  A word's 64-bit hash is a
polynomial over its bytes (A-Z folded to a-z), read off one running sum per block, so no
Python object is made for a word.  Blocks hold about a megabyte, whatever the row lengths;
only a single word longer than that makes a block larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over byte values that marks the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words end at ASCII white space, or at anything in ASCII but letters and digits.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
# The same after A-Z are lower-cased: capitals belong to words.
NOT_ALPHANUMERIC[0x41:0x5B] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()


def byte_values(data: np.ndarray) -> np.ndarray:
    """The polynomial's coefficients for an array of bytes."""
    return _VALUES[data]


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the polynomial's base and of its inverse, at least ``n``."""
    size = max(BLOCK_BYTES, n)
    if size not in _powers:
        rows = []
        for base in (_BASE, _BASE_INVERSE):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            rows.append(np.multiply.accumulate(row))
        if size > BLOCK_BYTES:
            return rows[0], rows[1]
        _powers[size] = (rows[0], rows[1])
    return _powers[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column in one array, and the row offsets into it (null: empty)."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, rows: np.ndarray, separator: np.ndarray):
    """Starts and ends of all words, and for every row the number of words before it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separator[data], out=inside[1:-1])
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    # A row's end also ends a word.
    cuts = rows[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    meeting = cuts[inside[cuts] & inside[cuts + 1]]
    first[meeting] = True
    last[meeting] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each span of bytes; spans are in order and do not overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        size = int(ends[stop - 1] - origin)
        up, down = powers(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[origin:origin + size]] * up[:size], out=sums[1:])
        begin, end = starts[at:stop] - origin, ends[at:stop] - origin
        hashes[at:stop] = mix((sums[end] - sums[begin]) * down[begin])
        at = stop
    return hashes


def word_hashes(column: pa.Array, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and each row's offsets into them."""
    data, rows = text_bytes(column)
    starts, ends, words = word_spans(data, rows, separator)
    return span_hashes(data, starts, ends), words


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the run at i starts with word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = mix(total) + hashes[k:k + n]
    return mix(total)
