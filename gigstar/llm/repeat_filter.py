"""A filter of bounded size that tells which hashed values can occur in more than one document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Values are told apart by this many leading bits, or by more for many values; the filter has one bit for each, 32 to 128 MB in all.
BITS = 28
MOST_BITS = 30
_PARTS = 64


def bits_for(values: int) -> int:
    """Leading bits that give each of so many values at least four places, within the filter's bounds."""
    return min(max(BITS, (4 * values).bit_length()), MOST_BITS)


def bucket(values: np.ndarray, leading: int) -> np.ndarray:
    return (values >> np.uint64(64 - leading)).astype(np.uint32)


class RepeatFilter:
    """True for every value that occurs in several documents, and for a few others that share a bit with another value.

    ``frequent``, if asked for, is the like filter of values with very many occurrences.
    """

    def __init__(self, bits: np.ndarray, frequent: RepeatFilter | None = None):
        self.bits = bits
        self.frequent = frequent

    def __call__(self, values: np.ndarray) -> np.ndarray:
        at = bucket(values, len(self.bits).bit_length() + 2)
        return (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _further(every: np.ndarray, sent: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur more often among all values than in the sorted buckets ``sent``, and how much more often."""
    b, n = np.unique(bucket(every, leading), return_counts=True)
    n -= np.searchsorted(sent, b, side="right") - np.searchsorted(sent, b)
    return b[n > 0], n[n > 0].astype(np.uint32)


def find_repeated(docs: DataFrame, values_of: Callable[[pa.RecordBatch], Iterator], frequent: int | None = None, leading: int = BITS) -> RepeatFilter:
    """Build the filter from the 64-bit hashed values that ``values_of`` yields, each once per document.

    Tasks send each bucket at most twice per array of values, sorted and
    packed; the receiving tasks keep two bits for each bucket as the rows
    stream by. So neither a frequent value nor a large table needs more
    memory. All parts are gathered at once; together they have a bit for each
    of the ``leading`` bits' values (twice that with ``frequent``). As a table outgrows
    the filter, more values share bits: the filter then lets more through, but
    never holds back a repeated value.

    With ``frequent``, ``values_of`` yields pairs: the values once per document, and
    all of them. Values with more than ``frequent`` occurrences in all documents are
    then told by the filter's own ``frequent``; it too may name a few others.
    """
    part_size = (1 << leading) // _PARTS
    kinds = [pa.int32(), pa.binary()] + [pa.binary()] * (frequent is not None)
    names = ["part", "buckets", "counts"][: len(kinds)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in values_of(batch):
                values, every = (values, None) if frequent is None else values
                b = np.sort(bucket(values, leading))
                b = np.concatenate([b[:2], b[2:][b[2:] != b[:-2]]])
                cuts = np.searchsorted(b, np.arange(_PARTS + 1, dtype=np.uint64) * part_size)
                parts = [k for k in range(_PARTS) if cuts[k] < cuts[k + 1]]
                low = b.view(np.uint8).reshape(-1, 4)[:, :3]  # the part tells the rest
                columns = [parts, [low[cuts[k] : cuts[k + 1]].tobytes() for k in parts]]
                if every is not None:
                    more, n = _further(every, b, leading)
                    ends = np.searchsorted(more, np.arange(_PARTS + 1, dtype=np.uint64) * part_size)
                    columns.append([np.stack([more[ends[k] : ends[k + 1]] % np.uint32(part_size), n[ends[k] : ends[k + 1]]]).tobytes() for k in parts])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed, *further in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                low = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 3)
                b = np.pad(low, ((0, 0), (0, 1))).view(np.uint32).ravel() % np.uint32(part_size)
                if part not in seen:
                    seen[part] = np.zeros((2, part_size), bool)
                    counts[part] = np.zeros(part_size if frequent is not None else 0, np.uint32)
                once, twice = seen[part]
                again = b[1:][b[1:] == b[:-1]]
                twice[again] = True
                twice[b[once[b]]] = True
                once[b] = True
                for more in further:
                    count = counts[part]
                    at, n = np.frombuffer(more.as_buffer(), np.uint32).reshape(2, -1)
                    for places, added in ((b, np.uint32(1)), (again, np.uint32(1)), (at, n)):
                        count[places] = np.minimum(count[places] + added, np.uint32(frequent + 1))
        for part, (_, twice) in seen.items():
            found = [twice] if frequent is None else [twice, counts[part] > frequent]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([zstandard.compress(np.packbits(f).tobytes())], pa.binary()) for f in found)], names)

    schema = ", ".join(["part int", *(f"{name} binary" for name in names[1:])])
    bits = np.zeros((len(names) - 1, (1 << leading) // 8), np.uint8)
    size = part_size // 8
    for row in docs.mapInArrow(pack, schema).repartition(_PARTS, "part").mapInArrow(gather, schema).collect():
        for held, found in zip(bits, row[1:]):
            held[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(zstandard.decompress(found), np.uint8)
    return RepeatFilter(bits[0], *map(RepeatFilter, bits[1:]))
