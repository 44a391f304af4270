"""Arrays packed into compressed bytes, to be sent between tasks."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; the like bytes of all numbers of an array stand together."""
    sizes = np.array([a.nbytes for a in arrays], np.int64)
    planes = [a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in map(np.ascontiguousarray, arrays)]
    return zstandard.compress(b"".join([sizes.tobytes(), *planes]), 3)


def unpacked(raw: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays that ``packed`` was given; ``kinds`` are their types."""
    raw = zstandard.decompress(raw)
    sizes = np.frombuffer(raw, np.int64, len(kinds))
    ends = np.cumsum(sizes) + 8 * len(kinds)
    planes = [np.frombuffer(raw[e - s : e], np.uint8).reshape(np.dtype(kind).itemsize, -1) for s, e, kind in zip(sizes.tolist(), ends.tolist(), kinds)]
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p, kind in zip(planes, kinds)]
