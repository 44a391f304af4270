"""Group documents whose sets of word shingles are similar, by an exact Jaccard join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigstar.llm.components import connected_components
from gigstar.llm.repeat_filter import bits_for, find_repeated
from gigstar.llm.set_filter import sets_with_company
from gigstar.llm.storage import written
from gigstar.llm.text_arrays import LOWER, byte_class, distinct, hash_runs, mix, runs, utf8_bytes, windows

BETWEEN_WORDS = byte_class((0x20, 0x20), (0x09, 0x0D))
SHINGLE_WORDS = 5

#: Documents link when 100 * intersection >= 80 * union.
SIMILARITY = 80

#: At most this many of the most frequent shingles form the frequent classes.
FREQUENT = 1_000_000
FREQUENT_AT_LEAST = 8

#: Columns of a set's sketch: 1024 bits, each the parity of how many shingles fall on it.
SKETCH = [f"w{k}" for k in range(16)]

_DOCS = 1 << 11  # documents in a slice; their number fits beside a 53-bit shingle in 64 bits
_U = np.uint64


class ShingleSets:
    """The distinct shingles of up to 2048 texts, sorted, as 64-bit values whose last 11 bits are zero."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        data = LOWER[data]
        starts, ends, owner = runs(data, offsets, BETWEEN_WORDS)
        hashes = hash_runs(data, starts, ends)
        at, shingles = windows(hashes, owner, SHINGLE_WORDS)
        owners, values = [owner[at]], [shingles]
        words = np.bincount(owner, minlength=len(texts))
        for size in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
            at, shingles = windows(hashes, owner, size)
            whole = words[owner[at]] == size
            owners.append(owner[at][whole])
            values.append(shingles[whole])
        keys = distinct(np.concatenate(owners).astype(np.uint64) << _U(53) | np.concatenate(values) >> _U(11))
        self.values = keys << _U(11)
        self.owner = (keys >> _U(53)).astype(np.int64)
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        self.ends = np.cumsum(self.sizes)
        sums = np.concatenate([[_U(0)], np.cumsum(mix(self.values))])
        self.ids = mix(sums[self.ends] - sums[self.ends - self.sizes] + self.sizes.astype(np.uint64) * _U(0x9E3779B97F4A7C15)).view(np.int64)

    def distinct(self) -> np.ndarray:
        """Numbers of the first text of each non-empty set."""
        first = np.unique(self.ids, return_index=True)[1]
        return first[self.sizes[first] > 0]

    def of(self, k: int) -> np.ndarray:
        return self.values[self.ends[k] - self.sizes[k] : self.ends[k]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), _DOCS):
            yield batch.slice(k, _DOCS)


def may_differ(size: int) -> int:
    """How many shingles of a set of this size can be missing from a similar set."""
    return size - -(-size * SIMILARITY // 100)


def signatures(shingles: np.ndarray, repeated: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Values of which two similar, different sets share at least one.

    All shingles have one order: those of a single document, then the rare
    ones, then the frequent ones in classes. A prefix in this order is
    extended until a similar set must share a rare shingle or two frequent
    shingles of one class within it. Rare shingles are signatures on their own,
    frequent ones in pairs. Classes are made for two neighbouring ranges of
    set sizes at a time, so that each holds few shingles of a set.
    """
    size = len(shingles)
    missing = may_differ(size) + 1 - int((~repeated).sum())
    if missing <= 0 or size < 2:
        return np.zeros(0, np.uint64)
    rare = shingles[repeated & ~frequent][:missing]
    missing -= len(rare)
    if not missing:
        return rare
    found, common = [rare], shingles[frequent]
    scale = int(np.log(size) / np.log(100 / SIMILARITY) + 1e-9)
    for context in (scale, scale + 1):
        classes = max(1, int((100 / SIMILARITY) ** (context - 1)) // 4)
        of = mix(common) % _U(classes)
        order = np.lexsort((common, of))
        value, of = common[order], of[order]
        covered = np.cumsum(np.concatenate([[False], of[1:] == of[:-1]]))
        length = int(np.searchsorted(covered, missing)) + 1
        value, of = value[:length], of[:length]
        apart = 1
        while apart < len(value) and (same := of[apart:] == of[:-apart]).any():
            found.append(mix(value[apart:][same] * _U(3) + mix(value[:-apart][same]) + _U(context)))
            apart += 1
    return np.unique(np.concatenate(found))


def sketch(mixed: np.ndarray) -> np.ndarray:
    """The sketch of a set, given as well mixed hashes."""
    odd = np.bincount((mixed >> _U(54)).astype(np.int64), minlength=64 * len(SKETCH)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_be_similar() -> Column:
    """Whether the sketches of sets ``x`` and ``y`` let them be similar.

    Shingles that both sets have leave no trace in the difference of their
    sketches, so it has at most as many bits as there are shingles in only one
    of the sets. Similar sets have few of these. No similar pair is ruled out.
    """
    apart = " + ".join(f"bit_count(x.{w} ^ y.{w})" for w in SKETCH)
    return F.expr(f"{100 + SIMILARITY} * ({apart}) <= {100 - SIMILARITY} * (x.size + y.size)")


def possible_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids that their sketches don't rule out."""
    x, y = sketches.alias("x"), sketches.alias("y")
    return pairs.join(x, F.col("a") == F.col("x.set")).join(y, (F.col("b") == F.col("y.set")) & may_be_similar()).select("a", "b")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose sets, from ``sets`` (``set``, ``shingles``), are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts the names and sizes of its different sets, and owner and value of each shingle."""
    for part in _slices(iter([batch])):
        sets = ShingleSets(part.column(1))
        once = np.zeros(len(part), bool)
        once[sets.distinct()] = True
        use = once[sets.owner]
        yield sets.ids, np.where(once, sets.sizes, 0), sets.owner[use], sets.values[use]


def _stored_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The shingles of stored sets, scrambled."""
    for k in range(0, len(batch), 1000):
        stored = b"".join(x.as_py() for x in batch.column(1).slice(k, 1000))
        yield mix(np.frombuffer(stored, np.uint64))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles`` (the size of its set) and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of five-word
    shingles (ASCII case ignored; a shorter text is one shingle) is at least
    0.8. ``component_id`` is the smallest id that can be reached over links.

    Documents with equal sets are treated as one. Sets with too many shingles
    of their own cannot link and are left out early. Others meet by their
    ``signatures`` and are verified. In each group of sets that share a
    signature, all are first compared only with a center, one of those with
    the fewest shingles of their own, which are the closest to the original of a
    group of copies. Only sets that this leaves in different components are
    then compared with each other, unless their sizes, own shingles or sketches rule a link out. So no link
    between components is missed, and groups of copies do not form all pairs.

    Null texts and texts without words have empty sets and link with nothing.
    Ids are integers; rows with equal ids and different texts each keep their own
    ``n_shingles``; rows without an id are left out. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    context = docs.sparkSession.sparkContext
    text_bytes = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    company = context.broadcast(sets_with_company(source, text_bytes, _sets, SIMILARITY))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = ShingleSets(part.column(1))
            stored: list[bytes | None] = [None] * len(part)
            first = sets.distinct()
            for k in first[company.value(sets.ids[first])]:
                stored[k] = sets.of(k).tobytes()
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets.sizes), pa.array(sets.ids), pa.array(stored, pa.binary())], ["id", "n", "set", "shingles"])

    described = written(source.mapInArrow(describe, "id long, n long, set long, shingles binary"), "shingle-sets")
    candidates = written(described.filter("shingles is not null").groupBy("set").agg(F.first("shingles").alias("shingles")), "candidate-sets")
    n_values = (candidates.agg(F.sum(F.octet_length("shingles").cast("long"))).first()[0] or 0) // 8
    repeats_here = context.broadcast(find_repeated(candidates, _stored_values, leading=bits_for(n_values)))

    def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in _stored_values(batch):
                common, n = np.unique(values, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(common[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    counted = candidates.mapInArrow(count_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.filter(F.col("n") >= FREQUENT_AT_LEAST).orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toPandas()
    frequent = context.broadcast(np.append(np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64)), _U(2**64 - 1)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, stored in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = np.frombuffer(stored.as_buffer(), np.uint64)
                mixed = mix(shingles)
                repeated = repeats_here.value(mixed)
                often = repeated & (frequent.value[np.searchsorted(frequent.value, mixed)] == mixed)
                if len(found := signatures(shingles, repeated, often)):
                    rows.append((name, len(shingles), int((~repeated).sum()), found.view(np.int64), stored.as_py(), *sketch(mixed).tolist()))
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    kinds = {"set": pa.int64(), "size": pa.int64(), "own": pa.int64(), "signatures": pa.list_(pa.int64()), "shingles": pa.binary(), **dict.fromkeys(SKETCH, pa.int64())}
    signed = written(candidates.mapInArrow(sign, "set long, size long, own long, signatures array<long>, shingles binary, " + ", ".join(f"{w} long" for w in SKETCH)), "signatures")
    sets, sketches = signed.select("set", "shingles"), signed.select("set", "size", *SKETCH)
    members = signed.select("set", "size", "own", F.explode("signatures").alias("signature"))
    center = F.min(F.struct(F.floor(25 * F.col("own") / F.col("size")).alias("level"), "set"))["set"].alias("center")
    groups = members.groupBy("signature").agg(center, F.count("*").alias("n"), F.min("size").alias("smallest")).filter("n > 1")
    met = members.join(groups, "signature").filter(_can_link("size", "greatest(smallest, size - own)", "size - own"))
    met = written(met.select(*members.columns, "center"), "signature-groups")
    pairs = met.filter("set != center").select(F.least("set", "center").alias("a"), F.greatest("set", "center").alias("b")).distinct()
    links = written(similar_pairs(possible_pairs(pairs, sketches), sets), "similar-pairs")
    roots = connected_components(links)

    placed = met.join(roots.withColumnRenamed("node", "set"), "set", "left").select(*members.columns, F.coalesce("root", "set").alias("root"))
    open_groups = placed.groupBy("signature").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).filter("r1 < r2").select("signature")
    placed = written(placed.join(open_groups, "signature"), "open-groups")
    theirs = placed.groupBy("set").agg(F.sort_array(F.collect_list("signature")).alias("signatures"))  # only those still open: all would be repeated in every row
    placed = written(placed.join(theirs, "set").join(signed.select("set", *SKETCH), "set"), "open-sets")
    x, y = placed.alias("x"), placed.alias("y")
    possible = (F.col("x.signature") == F.col("y.signature")) & (F.col("x.set") < F.col("y.set")) & (F.col("x.root") != F.col("y.root"))
    possible &= F.expr(_can_link("x.size", "y.size", "least(x.size - x.own, y.size - y.own)"))
    possible &= may_be_similar()
    possible &= F.expr("array_intersect(x.signatures, y.signatures)[0] = x.signature")  # each pair once, whatever it shares
    more_pairs = x.join(y, possible).select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    more = written(similar_pairs(more_pairs, sets), "similar-pairs")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    classes = described.select("id", "n", "set").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = classes.filter("n > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    found = classes.join(smallest, "root", "left")
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def _can_link(one: str, other: str, shared: str) -> str:
    """Whether sets of two sizes can be similar if they share ``shared`` shingles at most."""
    most = f"least({shared}, {one}, {other})"
    return f"100 * {most} >= {SIMILARITY} * ({one} + {other} - {most})"
