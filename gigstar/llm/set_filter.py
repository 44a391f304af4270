"""Find the sets of hashed values that can be similar to another set, by counting the values that no other set has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.llm.packing import packed, unpacked

#: Text whose values are compared in one task at a time; parts grow in number with the text, not in size.
PART_BYTES = 32 << 20

#: Values of a part are told apart by three bytes, names of sets in the result by 28 bits.
_KEYS = 1 << 24
_NAMES = 1 << 28
_U = np.uint64


class NameFilter:
    """True for every 64-bit name that it was built from, and for a few others that share a bit with one of these."""

    def __init__(self, names: DataFrame):
        at = F.col(names.columns[0]).bitwiseAND(F.lit(_NAMES - 1)) + 1
        held = names.select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("bit"))
        self.bits = np.zeros(_NAMES // 8 + 4096, np.uint8)
        for bucket, bitmap in held.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).collect():
            self.bits[4096 * bucket : 4096 * (bucket + 1)] = np.frombuffer(bitmap, np.uint8)

    def __call__(self, names: np.ndarray) -> np.ndarray:
        at = names & (_NAMES - 1)
        bit = at % 32768
        return (self.bits[4096 * (1 + at // 32768) + bit // 8] >> (bit % 8).astype(np.uint8) & 1).astype(bool)


def _packed_owners(owner: np.ndarray) -> bytes:
    """Sorted small numbers as bits: a one for each, a zero for each step to the next number."""
    bits = np.zeros(int(owner[-1]) + len(owner) if len(owner) else 0, bool)
    bits[owner + np.arange(len(owner))] = True
    return np.packbits(bits).tobytes()


def _owners(raw: bytes) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(raw, np.uint8)))
    return ones - np.arange(len(ones))


def leading(owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each value is in the smaller half of its set; the values of a set stand together, in order."""
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] < (sizes[owner] + 1) // 2


def most_own(sizes: np.ndarray, similarity: int) -> np.ndarray:
    """How many values of a set's smaller half can be missing from the smaller half of every similar set.

    Let ``a`` values be only in the set and ``b`` only in the similar one. Of
    the set's half, those are missing that the other set lacks, or those that
    ``b`` smaller values push out of the other half: at most
    ``max(a, (a + b + 1) / 2)``.
    """
    return np.maximum(sizes * (100 - similarity) // 100, (sizes * (100 - similarity) // similarity + 1) // 2)


def sets_with_company(texts: DataFrame, text_bytes: int, sets_of: Callable[[pa.RecordBatch], Iterator], similarity: int) -> NameFilter:
    """Names of all sets that can have a Jaccard similarity of ``similarity`` percent with another set.

    ``sets_of`` yields for groups of rows the sets' names, their sizes, and the
    owner and value of each of their members, in order of owner and value.
    Equal sets of a group come once; others have size 0.

    The smaller half of each set is dealt by value over as many parts as the
    text needs. Each part tells which values only one set has; a set
    with too many of them is left out. Values that repeat within a group are sent once.
    """
    parts = text_bytes // PART_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for names, sizes, owner, values in sets_of(batch):
                group += 1
                use = leading(owner, sizes)
                owner, values = owner[use], values[use] >> _U(11)
                if not len(values):
                    continue
                order = np.argsort(values)
                owner, values = owner[order], values[order]
                first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
                several = np.diff(np.append(first, len(values))) > 1
                owner, values = np.where(several, len(names), owner[first]), values[first]
                part = (values % _U(parts)).astype(np.int64)
                order = np.argsort(part * (len(names) + 1) + owner)
                owner, part = owner[order], part[order]
                keys = (values[order] // _U(parts) % _U(_KEYS)).astype(np.uint32).view(np.uint8).reshape(-1, 4)[:, :3]
                cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
                spans = list(zip(cuts.tolist(), cuts[1:].tolist()))
                listed: list[bytes | None] = [None] * len(spans)
                listed[group % len(spans)] = packed(names, sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[cuts[:-1]]), pa.array([group] * len(spans), pa.int64()), pa.array([keys[s:e].tobytes() for s, e in spans], pa.binary()),
                    pa.array([_packed_owners(owner[s:e]) for s, e in spans], pa.binary()), pa.array(listed, pa.binary())], ["part", "group", "keys", "owners", "sets"])

    def tell_own(part: pa.Table) -> pa.Table:
        """The owners of the values that occur once in a part."""
        rows = [np.pad(np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, 3), ((0, 0), (0, 1))).view(np.uint32).ravel() for k in part["keys"]]
        every = np.sort(np.concatenate(rows))
        shared = np.zeros(_KEYS, bool)
        shared[every[1:][every[1:] == every[:-1]]] = True
        own = [_packed_owners(_owners(o.as_py())[~shared[keys]]) for keys, o in zip(rows, part["owners"])]
        return pa.table({"group": part["group"], "owners": pa.array(own, pa.binary()), "sets": part["sets"]})

    def choose(group: pa.Table) -> pa.Table:
        """The sets of a group that do not have too many values of their own."""
        names, sizes = unpacked(next(s for s in group["sets"].to_pylist() if s is not None), np.int64, np.int64)
        own = np.zeros(len(names) + 1, np.int64)
        for owners in group["owners"].to_pylist():
            own += np.bincount(_owners(owners), minlength=len(own))
        return pa.table({"name": names[(sizes > 0) & (own[:-1] <= most_own(sizes, similarity))]})

    dealt = texts.mapInArrow(deal, "part long, group long, keys binary, owners binary, sets binary")
    told = dealt.groupBy("part").applyInArrow(tell_own, "group long, owners binary, sets binary")
    return NameFilter(told.groupBy("group").applyInArrow(choose, "name long"))
