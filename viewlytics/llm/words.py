"""Words and word n-grams of text columns as 64-bit hashes, with array operations on whole batches.

A word is a run of ASCII letters, digits and non-ASCII characters; case makes no difference for ASCII letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Words are hashed in stretches of about this many bytes.
STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random 64-bit number for each 64-bit input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = BYTES.copy()
_FOLDED[65:91] = BYTES[97:123]
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and where each text begins (with the end of the last)."""
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    if not len(column) or buffers[2] is None:
        return np.zeros(1, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return (data if len(data) else np.zeros(1, dtype=np.uint8)), offsets - offsets[0]


def rolling(data: np.ndarray, table: np.ndarray = BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Sums and inverse powers: bytes [s, e) hash to (sums[e] - sums[s]) * inverse[s], wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums, powers(pow(_BASE, -1, 1 << 64), len(data) + 1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, in order, and each text's number of words."""
    if not offsets[-1]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64)
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Words end where texts do.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + STRETCH)))
        sums, inverse = rolling(data[begin:ends[to - 1]], _FOLDED)
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return mixed(hashes), np.diff(np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring words, whatever text they belong to."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:i + n]
    return mixed(out)
