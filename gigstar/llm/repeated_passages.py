"""Find byte strings that several documents share with an enhanced suffix array, and remove the later copies."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.llm.packing import packed, unpacked
from gigstar.llm.repeat_filter import RepeatFilter, find_repeated
from gigstar.llm.storage import written
from gigstar.llm.text_arrays import distinct, hash_runs, mix, utf8_bytes

#: Anchors are the smallest hash of 16 bytes within a string of the least length.
ANCHOR_BYTES = 16

#: Text handled at a time, and text whose candidates share one suffix array.
SLICE_BYTES = 1 << 20
PART_BYTES = 4 << 20
_CACHED = 1 << 15

#: Text from which a task removes copies at a time.
TEXT_BYTES = 16 << 20

#: Strings around anchors with more occurrences than this are compared one by one, each in the task of its own hash.
FREQUENT = 1 << 12

#: Runs and such strings are combined in their first task up to about this many at a time.
STRINGS = 1 << 21

#: Different runs of several anchors are compared in one suffix array up to about this many at a time.
COMPARED = 1 << 13

#: What packed rows hold: runs of text, or spans of bytes that an earlier document has.
RUNS, SPANS = 0, 1

_U = np.uint64
_RATIO = _U(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about ``SLICE_BYTES`` of text, at most 2048 of them."""
    offsets = utf8_bytes(batch.column(1))[1]
    first = 0
    while first < len(batch):
        past = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        past = max(min(past, first + 2048, len(batch)), first + 1)
        yield batch.slice(first, past - first)
        first = past


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    hashes = (data.astype(np.uint64) + _U(1)) * _RATIO
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = hashes[:-step] * _U(0xD6E8FEB86659FD93) + (hashes[step:] ^ (hashes[step:] >> _U(32)))
        width += step
    return mix(hashes)


def _anchored(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of ``ANCHOR_BYTES`` bytes from each place on; for each string of ``least`` bytes its lowest one, and where that first stands."""
    count, whole = len(data) - least + 1, least - ANCHOR_BYTES + 1
    hashes, values, places = [], [], []
    for k in range(0, count, _CACHED):
        found = _hashes(data[k : k + _CACHED + least - 1], ANCHOR_BYTES)
        hashes.append(found[:_CACHED] if k + _CACHED < count else found)
        lowest = found >> _U(16) << _U(16) | np.arange(len(found), dtype=np.uint64)  # of equal hashes the first
        width, here = 1, len(found) - whole + 1
        while 2 * width <= whole:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:here], lowest[whole - width : whole - width + here])
        values.append(lowest >> _U(16) << _U(16))
        places.append((lowest & _U(0xFFFF)).astype(np.int64) + k)
    return np.concatenate(hashes), np.concatenate(values), np.concatenate(places)


class Anchors:
    """The texts' strings of ``least`` bytes, in runs of neighbours with one anchor.

    Equal strings have equal anchors wherever they stand, so all copies of a
    string can be brought together by anchor. ``starts`` to ``ends`` are the
    bytes that the strings of each run cover.

    An anchor often repeats where the text around it does not. A string reaches
    further to one side of its anchor than to the other, and its copies share
    the bytes on that side: its surroundings. With ``anchors``, a filter, only strings
    with such anchors are kept; with ``surroundings`` only those that pass it too.
    """

    def __init__(self, texts: pa.Array, least: int, anchors: RepeatFilter | None = None, surroundings: RepeatFilter | None = None):
        self.data, self.offsets = utf8_bytes(texts)
        count = len(self.data) - least + 1
        whole = least - ANCHOR_BYTES + 1
        none = np.zeros(0, np.int64)
        self.starts, self.ends, self.owner, self.values, self.around = none, none, none, none.astype(np.uint64), none.astype(np.uint64)
        if count <= 0:
            return
        hashes, lowest, place = _anchored(self.data, least)
        sizes = np.diff(self.offsets)
        use = np.ones(count, bool)
        for k in np.flatnonzero(sizes):  # strings that would run into the next text
            use[max(self.offsets[k], self.offsets[k + 1] - least + 1) : self.offsets[k + 1]] = False
        if anchors is not None:
            use &= anchors(lowest)
        at = np.flatnonzero(use)
        if anchors is not None and len(at):
            side = min(whole // 2, ANCHOR_BYTES)
            begin = place[at] - np.where(place[at] - at >= whole // 2, side, 0)
            new = np.concatenate([[True], begin[1:] != begin[:-1]])
            first = begin[new]
            around = mix(hashes[first] * _RATIO ^ hashes[first + side])
            if surroundings is None:
                self.around = self._once_per_text(np.searchsorted(self.offsets, first, side="right") - 1, around)
            else:
                at = at[surroundings(around >> _U(11) << _U(11))[np.cumsum(new) - 1]]
        if not len(at):
            return
        lowest = lowest[at]
        new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (at[1:] != at[:-1] + 1)])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(at)))
        pieces = -(-length // whole)  # long runs of a repeated pattern are cut
        index = np.repeat(first, pieces) + whole * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        past = np.minimum(index + whole, np.repeat(first + length, pieces))
        self.starts, self.ends = at[index], at[past - 1] + least
        self.values = lowest[index]
        self.owner = np.searchsorted(self.offsets, self.starts, side="right") - 1

    def once_per_text(self) -> np.ndarray:
        return self._once_per_text(self.owner, self.values)

    @staticmethod
    def _once_per_text(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
        return distinct(owner.astype(np.uint64) << _U(53) | values >> _U(11)) << _U(11)


def intervals(shared: np.ndarray, left: np.ndarray, first_doc: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int, int]]:
    """Maximal repeats among the sorted suffixes ``low`` to ``high``: first suffix, last suffix, length, smallest document.

    ``shared[k]`` is the length of the common prefix of suffixes k and k + 1.
    A stack holds the open intervals of the common-prefix tree. An interval
    is a maximal repeat if the bytes before its suffixes (``left``; -1: none
    or different ones) are not all the same.
    """
    stack: list[list[int]] = []
    for k in range(low, high + 1):
        start, before, doc = k, left[k], first_doc[k]
        following = shared[k] if k < high else 0
        while stack and stack[-1][0] > following:
            length, start, other, least = stack.pop()
            before = before if before == other else -1
            doc = min(doc, least)
            if before < 0:
                yield start, k, length, doc
        if following:
            if stack and stack[-1][0] == following:
                top = stack[-1]
                top[2] = before if before == top[2] else -1
                top[3] = min(doc, top[3])
            else:
                stack.append([following, start, before, doc])


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_doc: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Where strings of at least ``least`` bytes occur in several of the given distinct runs of text.

    Returns arrays with an entry per occurrence: number of the repeat, number of the run,
    offset in the run, length, and the smallest document of the repeat.
    """
    count = ends - starts - least + 1
    run = np.repeat(np.arange(len(starts)), count)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    rest = (ends - starts)[run] - offset
    words = max(-(-int(rest.max(initial=0)) // 8), 1)
    padded = np.append(data, np.zeros(words * 8 + 1, np.uint8))
    text = np.lib.stride_tricks.sliding_window_view(padded, words * 8)[starts[run] + offset][:, : words * 8]
    text[np.arange(words * 8) >= rest[:, None]] = 0
    keys = text.view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    differ = text[order[1:]] != text[order[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), words * 8)
    shared = np.minimum(shared, np.minimum(rest[order[1:]], rest[order[:-1]]))
    shared = np.append(np.where(shared >= least, shared, 0), 0)
    left = np.where(offset > 0, data[np.maximum(starts[run] + offset - 1, 0)].astype(np.int64), -1)[order]
    docs = first_doc[run][order]

    joined = np.flatnonzero((shared > 0) & ~np.concatenate([[False], shared[:-1] > 0]))  # first suffixes of the outermost intervals
    last = np.flatnonzero((shared == 0) & np.concatenate([[False], shared[:-1] > 0]))
    found: list[tuple[int, int, int, int]] = []
    if len(joined):
        bounds = np.stack([joined, last + 1], 1).ravel()[: 2 * len(joined)]
        padded = np.append(left, 0)
        same = (np.minimum.reduceat(padded, bounds)[::2] == np.maximum.reduceat(padded, bounds)[::2]) & (left[joined] >= 0)
        lists = shared.tolist(), left.tolist(), docs.tolist()
        for low, high in zip(joined[~same].tolist(), last[~same].tolist()):
            found += intervals(*lists, low, high)
    low, high, length, doc = np.array(found, np.int64).reshape(-1, 4).T
    size = high - low + 1
    member = np.repeat(low, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(np.arange(len(low)), size), run[order][member], offset[order][member], np.repeat(length, size), np.repeat(doc, size)


class SharedRuns:
    """The candidate runs of one part of the anchors, and for each what it shares with other documents.

    ``pieces`` hold the runs of each slice of documents: the slice's name, then for each run its
    anchor, length, how far the ids of its documents reach, the first of them and the place there, and all text.
    """

    KINDS = np.int64, np.uint32, np.uint16, np.int64, np.int64, np.int64, np.uint8

    def __init__(self, pieces: list[list[np.ndarray]], least: int):
        slices_of, anchors, sizes, reach, first, place, data = zip(*pieces)
        self.base = dict(zip((int(s[0]) for s in slices_of), np.cumsum([0, *map(len, sizes)]).tolist()))
        anchors, sizes, reach, first, self.place, data = (np.concatenate(p) for p in (anchors, sizes, reach, first, place, data))
        self.first = first
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = hash_runs(data, ends - sizes, ends)
        _, kept, self.of = np.unique(ids, return_index=True, return_inverse=True)
        low, high = np.full(len(kept), np.iinfo(np.int64).max), np.full(len(kept), np.iinfo(np.int64).min)
        np.minimum.at(low, self.of, first)
        np.maximum.at(high, self.of, first + reach)
        starts, ends, anchors = (ends - sizes)[kept], ends[kept], anchors[kept]
        whole = np.flatnonzero(low < high)  # runs that several documents have as they are
        _, group, members = np.unique(anchors, return_inverse=True, return_counts=True)
        some = np.flatnonzero(members[group] > 1)
        repeat, run, offset, length, doc = maximal_repeats(data, starts[some], ends[some], low[some], least)
        columns = (
            np.concatenate([whole, some[run]]),
            np.concatenate([np.arange(len(whole)), repeat + len(whole)]),
            np.concatenate([np.zeros(len(whole), np.int64), offset]),
            np.concatenate([(ends - starts)[whole], length]),
            np.concatenate([low[whole], doc]),
        )
        order = np.argsort(columns[0], kind="stable")
        self.run, *self.rows = (c[order] for c in columns)

    def first_occurrences(self) -> list[np.ndarray]:
        """The repeats at the first place of each run in each slice."""
        return self._repeats(self.of, self.first, self.place)

    def more_occurrences(self, blob: bytes) -> list[np.ndarray]:
        """The repeats at the other places of a slice's runs."""
        name, run, docs, places = unpacked(blob, np.int64, np.int64, np.int64, np.int64)
        return self._repeats(self.of[self.base[int(name[0])] + run], docs, places)

    def _repeats(self, run: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Number of the repeat, document, start, length and first document."""
        low, high = np.searchsorted(self.run, run), np.searchsorted(self.run, run, side="right")
        count = high - low
        row = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        repeat, offset, length, first = (r[row] for r in self.rows)
        return [repeat, np.repeat(docs, count), np.repeat(starts, count) + offset, length, first]


def later_spans(found: list[np.ndarray]) -> list[np.ndarray]:
    """Document, start and end of the bytes that an earlier document has, overlapping ones joined."""
    _, docs, starts, lengths, first = found
    later = docs > first
    docs, starts, ends = docs[later], starts[later], (starts + lengths)[later]
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    new = np.concatenate([[True], docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, bool)
    shift = np.cumsum(new) * (int(ends.max(initial=0)) + 1)  # documents one after the other on one line
    reached = np.maximum.accumulate(ends + shift)
    new[1:] |= (starts + shift)[1:] > reached[:-1]
    last = np.append(np.flatnonzero(new)[1:], len(docs)) - 1 if len(docs) else np.flatnonzero(new)
    return [docs[new], starts[new], (reached - shift)[last]]


def strings_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the strings of ``least`` bytes in the given runs, the number of each one's run, and its place in the data."""
    sizes = ends - starts
    run = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(run)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    whole = np.flatnonzero(at + least <= ends[run])
    return _hashes(data[at], least)[whole] if len(whole) else np.zeros(0, np.uint64), run[whole], at[whole]


def first_documents(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each string the smallest document that has an equal one."""
    order = np.argsort(strings)
    new = np.diff(strings[order], prepend=~strings[order[:1]]) != 0
    first = np.empty_like(docs)
    if len(docs):
        first[order] = np.minimum.reduceat(docs[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return first


def several(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the group of each value has different values."""
    order = np.lexsort((values, groups))
    new = np.diff(groups[order], prepend=~groups[order[:1]]) != 0
    found = np.zeros(len(groups), bool)
    if len(groups):
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(groups)) - 1
        found[order] = (values[order[first]] != values[order[last]])[np.cumsum(new) - 1]
    return found


def combined(pieces: list[tuple[np.ndarray, ...]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Runs of each one's smallest document, and the spans of the other documents' equal runs.

    Each piece holds the runs' hashes, anchors, documents, places and lengths.
    """
    runs = [np.concatenate(p) for p in zip(*pieces)]
    ids, _, docs, places, sizes = runs
    first = first_documents(ids, docs)
    return [c[docs == first] for c in runs], later_spans([ids, docs, places, sizes, first])


def joined_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of the given runs back to back."""
    return np.frombuffer(b"".join([data[s:e].tobytes() for s, e in zip(starts.tolist(), ends.tolist())]), np.uint8)


def split_runs(runs: list[np.ndarray], target: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The runs of each target: anchors, lengths, documents, places, and their bytes back to back."""
    *columns, data = runs
    ends = np.cumsum(columns[1], dtype=np.int64)
    for number, own in _cuts(target, np.argsort(target, kind="stable")):
        yield number, [*(c[own] for c in columns), joined_runs(data, (ends - columns[1])[own], ends[own])]


def candidates(batch: pa.RecordBatch, least: int, anchors: RepeatFilter, surroundings: RepeatFilter) -> list[np.ndarray]:
    """Runs that other documents may share: starts and ends in the batch's text, anchors and row numbers."""
    offsets, rows = utf8_bytes(batch.column(1))[1], 0
    pieces = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]]
    for part in slices(batch):
        found = Anchors(part.column(1), least, anchors, surroundings)
        pieces.append([found.starts + offsets[rows], found.ends + offsets[rows], found.values, found.owner + rows])
        rows += len(part)
    return [np.concatenate(p) for p in zip(*pieces)]


def _shared(source: DataFrame, least: int, frequent: int | None = None) -> tuple[Broadcast, Broadcast]:
    """Filters of the anchors, and of the surroundings of these, that several documents have."""
    spark = source.sparkSession

    def anchors(batch: pa.RecordBatch) -> Iterator:
        for part in slices(batch):
            found = Anchors(part.column(1), least)
            yield found.once_per_text() if frequent is None else (found.once_per_text(), found.values)

    repeated = spark.sparkContext.broadcast(find_repeated(source, anchors, frequent))

    def surroundings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            yield Anchors(part.column(1), least, repeated.value).around

    return repeated, spark.sparkContext.broadcast(find_repeated(source, surroundings))


def _text_bytes(source: DataFrame) -> int:
    return source.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _cuts(target: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each target with its rows, which ``order`` puts side by side."""
    cuts = np.append(np.flatnonzero(np.diff(target[order], prepend=-1)), len(order))
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield int(target[order[low]]), order[low:high]


def _sent(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], ["part", "kind", "packed"])


def _dealt(target: np.ndarray, kind: int, *columns: np.ndarray) -> list[tuple[int, int, bytes]]:
    """The rows of each target, packed together."""
    return [(part, kind, packed(*(c[own] for c in columns))) for part, own in _cuts(target, np.argsort(target, kind="stable"))]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """The kinds and packed rows of each part, from batches sorted by part."""
    rows = ((part, (kind, blob)) for batch in batches for part, kind, blob in zip(*(c.to_pylist() for c in batch.columns)))
    for part, held in groupby(rows, itemgetter(0)):
        yield part, [row for _, row in held]


_SENT = "part long, kind int, packed binary"


def find_repeats(docs: DataFrame, least: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Occurrences of maximal repeats of at least ``least`` bytes that different documents share.

    Each row is one occurrence: ``repeat`` (equal for all occurrences of one
    repeat), ``id``, ``start`` and ``length`` in bytes, and ``first``, the smallest
    document that has it. A repeat is followed as far as its strings of ``least``
    bytes share an anchor; longer passages appear as overlapping repeats.

    Only runs whose anchor and its surroundings occur in several documents leave their task. The
    text of equal runs is sent once per slice of documents, with the smallest id;
    where runs occur is streamed past the finished suffix array. All different
    runs of an anchor meet in one task, which must hold them.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    n_parts = max(1, _text_bytes(source) // PART_BYTES)
    repeated, shared_around = _shared(source, least)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            starts, ends, values, owner = candidates(batch, least, repeated.value, shared_around.value)
            docs_of = batch.column(0).to_numpy()[owner]
            places = starts - offsets[owner]
            ids = hash_runs(data, starts, ends)
            target = (mix(values) % _U(n_parts)).astype(np.int64)
            name = np.array([uuid.uuid4().int >> 65], np.int64)
            rows = []
            for number, own in _cuts(target, np.lexsort((docs_of, ids, target))):
                new = np.concatenate([[True], ids[own][1:] != ids[own][:-1]])
                at = np.flatnonzero(new)
                one, last = own[at], own[np.append(at[1:], len(own)) - 1]
                sizes = (ends - starts)[one].astype(np.uint16)
                rows.append((number, 0, packed(name, (values[one] >> _U(32)).astype(np.uint32), sizes, docs_of[last] - docs_of[one], docs_of[one], places[one], joined_runs(data, starts[one], ends[one]))))
                if not new.all():
                    rows.append((number, 1, packed(name, (np.cumsum(new) - 1)[~new], docs_of[own][~new], places[own][~new])))
            yield _sent(rows)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, texts, shared = None, [], None

        def rows(found: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (found[0] + (part << 32), *found[1:])], names)

        for batch in batches:
            for number, kind, blob in zip(*(c.to_pylist() for c in batch.columns)):
                if number != part:
                    if texts:
                        yield rows(SharedRuns(texts, least).first_occurrences())
                    part, texts, shared = number, [], None
                if kind == 0:
                    texts.append(unpacked(blob, *SharedRuns.KINDS))
                    continue
                if texts:
                    shared, texts = SharedRuns(texts, least), []
                    yield rows(shared.first_occurrences())
                yield rows(shared.more_occurrences(blob))
        if texts:
            yield rows(SharedRuns(texts, least).first_occurrences())

    names = ["repeat", "id", "start", "length", "first"]
    sent = source.mapInArrow(send, _SENT).repartition("part").sortWithinPartitions("part", "kind")
    return sent.mapInArrow(match, ", ".join(f"{name} long" for name in names))


def remove_repeats(docs: DataFrame, least: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.

    A byte goes if a string of ``least`` bytes around it also starts in a
    document with a smaller id. Strings are judged on the input. ``kept`` may cut
    characters of several bytes. Null texts are empty. Ids are integers; rows
    with equal ids count as one document, and each loses what any of them loses;
    rows without an id are returned whole. Other columns are ignored.

    Most copies are equal in whole runs, so runs are first compared by their
    hashes: all but the smallest document's are known to be later. Only where an
    anchor still has different runs is their text sent to a suffix array, once for
    each different run. So copies cost a few bytes each, however many there are.

    A frequent anchor can have other text around it in every document. Its
    strings are therefore compared one by one, spread by their own hashes. So a passage that a
    third of all documents share needs no more memory than another.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = source.filter("id is not null")
    total = _text_bytes(source)
    n_parts, n_texts = max(1, total // PART_BYTES), max(1, total // TEXT_BYTES)
    n_different = min(n_parts, 64 + n_parts // 16)  # few parts, so that what is sent from one task to another stays large enough to pack well
    repeated, shared_around = _shared(known, least, FREQUENT)

    def text_part(docs_of: np.ndarray) -> np.ndarray:
        return (mix(docs_of.astype(np.uint64)) % _U(n_texts)).astype(np.int64)

    def spans_sent(pieces: list[list[np.ndarray]]) -> list[tuple[int, int, bytes]]:
        spans = [np.concatenate(p) for p in zip(*pieces)]
        return _dealt(text_part(spans[0]), SPANS, *spans)

    def runs_sent(pieces: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """Runs of each one's smallest document for the tasks of their anchors, and the spans of the other documents' runs."""
        runs, spans = combined(pieces)
        ids, anchors = runs[:2]
        rows = _dealt((np.where(anchors > 0, anchors, ids) % _U(n_parts)).astype(np.int64), RUNS, *runs)
        if len(spans[0]):
            rows.append((int(ids[0] % _U(n_parts)), SPANS, packed(*spans)))
        return _sent(rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            starts, ends, values, owner = candidates(batch, least, repeated.value, shared_around.value)
            docs_of = batch.column(0).to_numpy()
            frequent = repeated.value.frequent(values)
            few, many = np.flatnonzero(~frequent), np.flatnonzero(frequent)
            anchors = np.maximum(mix(values[few]) >> _U(32), _U(1)).astype(np.uint32)
            held.append((hash_runs(data, starts[few], ends[few]), anchors, docs_of[owner[few]], (starts - offsets[owner])[few], (ends - starts)[few].astype(np.uint16)))
            for own in np.split(many, range(_CACHED, len(many), _CACHED)):
                strings, run, at = strings_of(data, starts[own], ends[own], least)
                row = owner[own][run]
                held.append((strings, np.zeros(len(at), np.uint32), docs_of[row], at - offsets[row], np.full(len(at), least, np.uint16)))
                if sum(len(h[0]) for h in held) > STRINGS:
                    yield runs_sent(held)
                    held = []
        if any(len(h[0]) for h in held):
            yield runs_sent(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of the runs that an earlier document has, and the first documents' runs whose anchor has others."""
        spans: list[list[np.ndarray]] = []
        wanted: list[list[np.ndarray]] = []

        def rows_sent() -> pa.RecordBatch:
            runs = [np.concatenate(p) for p in zip(*wanted)]
            return _sent(spans_sent(spans) + (_dealt(text_part(runs[0]), RUNS, *runs) if runs else []))

        for _, rows in _parts(batches):
            spans += [unpacked(blob, np.int64, np.int64, np.int64) for kind, blob in rows if kind == SPANS]
            runs = [unpacked(blob, np.uint64, np.uint32, np.int64, np.int64, np.uint16) for kind, blob in rows if kind == RUNS]
            if runs:
                (ids, anchors, docs_of, places, sizes), later = combined(runs)
                spans.append(later)
                own = several(anchors, ids) & (anchors > 0)
                wanted.append([docs_of[own], places[own], sizes[own], anchors[own]])
            if sum(len(s[0]) for s in spans + wanted) > STRINGS:
                yield rows_sent()
                spans, wanted = [], []
        if spans:
            yield rows_sent()

    compared = written(known.mapInArrow(send, _SENT).repartition("part").sortWithinPartitions("part").mapInArrow(compare, _SENT), "repeats")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            target = text_part(np.where(missing, np.arange(len(ids)), ids))
            rows = []
            for part, own in _cuts(target, np.argsort(target, kind="stable")):
                rows.append((part, RUNS, packed(ids[own], missing[own], np.diff(offsets)[own], joined_runs(data, offsets[own], offsets[own + 1]))))
            yield _sent(rows)

    def texts_and_places(texts: pa.Table, places: pa.Table, *kinds: type) -> Iterator[tuple[np.ndarray, ...]]:
        """Ids, missing ids, offsets and bytes of texts; the places by document, and from which to which of them each text has."""
        held = [unpacked(blob.as_py(), np.int64, *kinds) for blob in places.column("packed")] or [[np.zeros(0, k) for k in (np.int64, *kinds)]]
        columns = [np.concatenate(c) for c in zip(*held)]
        order = np.lexsort((columns[1], columns[0]))
        columns = [c[order] for c in columns]
        for blob in texts.column("packed"):
            ids, missing, sizes, data = unpacked(blob.as_py(), np.int64, np.bool_, np.int64, np.uint8)
            low, high = (np.searchsorted(columns[0], ids, side=side) for side in ("left", "right"))
            yield ids, missing, np.append(0, np.cumsum(sizes)), data, columns, low, np.where(missing, low, high)

    def take(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        """The text of runs that are still to be compared."""
        pieces = []
        for ids, _, offsets, data, (docs_of, places, sizes, anchors), low, high in texts_and_places(texts, wanted, np.int64, np.uint16, np.uint32):
            text = np.repeat(np.arange(len(ids)), high - low)
            run = np.arange(len(text)) + np.repeat(high - np.cumsum(high - low), high - low)
            whole = places[run] + sizes[run] <= np.diff(offsets)[text]  # rows with equal ids can have shorter texts
            text, run = text[whole], run[whole]
            starts = offsets[text] + places[run]
            pieces.append([anchors[run], sizes[run], docs_of[run], places[run], joined_runs(data, starts, starts + sizes[run])])
        if not pieces:
            return pa.Table.from_batches([_sent([])])
        runs = [np.concatenate(p) for p in zip(*pieces)]
        return pa.Table.from_batches([_sent([(part, RUNS, packed(*own)) for part, own in split_runs(runs, runs[0].astype(np.int64) % n_different)])])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of what different runs share with those of an earlier document."""
        spans: list[list[np.ndarray]] = []
        for _, rows in _parts(batches):
            runs = [np.concatenate(p) for p in zip(*(unpacked(blob, np.uint32, np.uint16, np.int64, np.int64, np.uint8) for _, blob in rows))]
            group = runs[0].astype(np.int64) // n_different % (1 + len(runs[0]) // COMPARED)
            for _, (anchors, sizes, docs_of, places, data) in split_runs(runs, group):
                none = np.zeros(len(anchors), np.int64)
                spans.append(later_spans(SharedRuns([[none[:1], anchors, sizes, none, docs_of, places, data]], least).first_occurrences()))
            if sum(len(s[0]) for s in spans) > STRINGS:
                yield _sent(spans_sent(spans))
                spans = []
        if spans:
            yield _sent(spans_sent(spans))

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        rows = []
        for ids, missing, offsets, data, (_, starts, ends), low, high in texts_and_places(texts, spans, np.int64, np.int64):
            raw_of = data.tobytes()
            for k, (own, none) in enumerate(zip(ids.tolist(), missing.tolist())):
                raw, kept, at, n_spans, reached = raw_of[offsets[k] : offsets[k + 1]], [], 0, 0, -1
                for start, end in zip(starts[low[k] : high[k]].tolist(), ends[low[k] : high[k]].tolist()):
                    end = min(end, len(raw))
                    if start > reached and start < end:
                        kept.append(raw[at:start])
                        n_spans += 1
                    at = reached = max(reached, end)
                kept = b"".join([*kept, raw[at:]])
                rows.append((None if none else own, len(raw), len(raw) - len(kept), n_spans, kept))
        columns = zip(*rows) if rows else [()] * 5
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.binary()])], ["own", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = source.mapInArrow(deal, _SENT).groupBy("part")
    different = texts.cogroup(compared.filter(F.col("kind") == RUNS).groupBy("part")).applyInArrow(take, _SENT)
    matched = different.repartition("part").sortWithinPartitions("part").mapInArrow(match, _SENT)
    spans = compared.filter(F.col("kind") == SPANS).union(matched).groupBy("part")
    cleaned = texts.cogroup(spans).applyInArrow(cut, "own long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.select(F.col("own").cast(docs.schema[id_column].dataType).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
