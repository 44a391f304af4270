"""Text columns of Arrow batches as byte arrays, with runs of bytes (words, lines) hashed at once.

All functions work on the UTF-8 bytes of a whole batch: ``data`` holds the
bytes of its texts back to back and ``offsets`` says where each text begins.
Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes hashed at a time; the arrays for them stay in the processor's cache.
SLICE_BYTES = 1 << 16

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_RATIO = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_RATIO))
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of an odd ratio and of its inverse modulo 2**64, one per byte of a slice."""
    if not _POWERS:
        for ratio in (_RATIO, pow(_RATIO, -1, 1 << 64)):
            steps = np.full(SLICE_BYTES + 1, ratio, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the offsets of the texts in them."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; for many values this is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def runs(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the longest runs without separator bytes; none crosses texts."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    last = offsets[1:][offsets[1:] > 0] - 1
    at_last = inside[last].copy()
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[last] = at_last
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; equal bytes give equal hashes in every task.

    Runs must be in order and not overlap. The work is done a slice of bytes
    at a time, so memory does not grow with the batch.
    """
    powers, inverse = _powers()
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        past = max(int(np.searchsorted(ends, low + SLICE_BYTES, side="right")), first + 1)
        high = ends[past - 1]
        if high - low > SLICE_BYTES:  # one run longer than a slice
            hashes[first] = xxhash.xxh3_64_intdigest(data[low:high].tobytes())
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data[low:high]] * powers[: high - low], out=sums[1:])
            s, e = starts[first:past] - low, ends[first:past] - low
            hashes[first:past] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        first = past
    return hashes


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word numbers and hashes of all windows of ``size`` words within one text."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    combined = np.full(count, size, np.uint64)
    for k in range(size):
        combined = combined * _U(_RATIO) + hashes[k : k + count]
        combined ^= combined >> _U(32)
    at = np.flatnonzero(owner[:count] == owner[size - 1 :])
    return at, mix(combined[at])
