"""Vectorised text kernels over Arrow batches: prefix hashes, words and shingles.

All hashes are 64-bit polynomials of the UTF-8 bytes, taken from running sums:
with ``P = prefix_sums(buf)``, ``spans(P, s, e)`` is the hash of every byte
range ``[s, e)`` at a constant cost, wherever the range starts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds a task's memory unless one text is longer.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below at least ``n``; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 64), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(buf: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``buf``: entry ``i`` covers its first ``i`` bytes."""
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_CODES[buf] * _power(_BASE, len(buf))[: len(buf)], out=sums[1:])
    return sums


def spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal bytes give equal hashes."""
    inverse = _power(pow(_BASE, -1, 2**64), len(sums))
    return (sums[end] - sums[start]) * inverse[start]


def release_memory() -> None:
    """Give memory that is free, but kept for later, back to the system."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def frugal(run):
    """``run`` for ``mapInArrow``; when a task ends, the memory that it freed goes back to the system.

    Python workers live on between tasks, and would otherwise keep the most that any of them needed.
    """
    def task(batches):
        yield from run(batches)
        release_memory()

    return task


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks ``(first row, bytes, offsets)``; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]: offsets[last]], offsets[row: last + 1] - offsets[row]
        row = last


def words(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and the row each is in."""
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = ~_SPACES[buf]
    cut = np.zeros(len(buf) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(buf: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``width``-word shingles as ascending hashes, and the rows' offsets in them.

    A-Z count as a-z. A text of fewer words is one shingle; without words its set is empty.
    """
    buf = _LOWER[buf]
    starts, ends, row = words(buf, offsets)
    word = mixed(spans(prefix_sums(buf), starts, ends))
    n = np.bincount(row, minlength=len(offsets) - 1)
    joint, whole = np.zeros(len(word), np.uint64), np.zeros(len(word), bool)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(word))  # words from here to the text's end
    for k in range(width):
        here = np.flatnonzero(left > k)
        joint[here] = mixed(joint[here] * np.uint64(_BASE) + word[here + k])
    first = left == np.repeat(n, n)
    whole = (left >= width) | first
    row, joint = row[whole], joint[whole]
    ends = np.searchsorted(row, np.arange(1, len(offsets)))
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):  # far faster than one sort by row and hash
        joint[start:end].sort()
    new = np.ones(len(joint), bool)
    new[1:] = (joint[1:] != joint[:-1]) | (row[1:] != row[:-1])
    return joint[new], np.searchsorted(row[new], np.arange(len(offsets)))
