"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.llm.columns import with_text_columns
from gigstar.llm.names import free_names
from gigstar.llm.storage import written
from gigstar.llm.text_arrays import LOWER, byte_class, hash_runs, runs, utf8_bytes, windows

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

#: The windows of a block of items are held in every task, so its text has this many bytes at most.
ITEM_BYTES = 64 << 20

#: Longer items are cut into overlapping pieces that start this many words apart.
PIECE_WORDS = 10_000


class Words:
    """The words of a column of texts: lower-cased bytes, places and hashes."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = utf8_bytes(texts)
        self.data = LOWER[data]
        self.starts, self.ends, self.owner = runs(self.data, self.offsets, BETWEEN_WORDS)
        self.hashes = hash_runs(self.data, self.starts, self.ends)

    def text(self, first: int, size: int) -> bytes:
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first : first + size], self.ends[first : first + size]))


def item_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[str, str]]]:
    """The items (``item``, ``text``) in blocks of at most ``ITEM_BYTES`` of text; a block is empty only if there are no items.

    Pieces of a long item overlap so that each of its windows lies in one of them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = Words(pa.array([text.as_py()], pa.string()))
                n = len(words.starts)
                pieces = [words.text(k, min(n - k, PIECE_WORDS + size - 1)).decode() for k in range(0, max(n - size, 0) + 1, PIECE_WORDS)] if n else []
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()), pa.array(pieces, pa.string())], ["item", "text"])

    block, held = [], 0
    for item, text in items.mapInArrow(cut, "item string, text string").toLocalIterator():
        length = len(text.encode())
        if block and held + length > ITEM_BYTES:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += length
    yield block


class ItemWindows:
    """All windows of the benchmark items: by size, the sorted hashes; by text, the items that have it."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        words = Words(pa.array([text for _, text in items], pa.string()))
        counts = np.bincount(words.owner, minlength=len(items))
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[int]] = {}
        first = np.concatenate([[0], np.cumsum(counts)])
        for k, (item, _) in enumerate(items):
            length = min(size, int(counts[k]))
            for at in range(first[k], first[k + 1] - length + 1) if length else ():
                self.items.setdefault(words.text(at, length), set()).add(item)
                hashes.setdefault(length, []).append(at)
        self.hashes = {}
        for length, at in hashes.items():
            starts, all_hashes = windows(words.hashes, words.owner, length)
            self.hashes[length] = np.unique(all_hashes[np.searchsorted(starts, at)])


def scan(texts: pa.Array, found: ItemWindows) -> tuple[Words, np.ndarray, dict[int, set[str]]]:
    """The words of the texts, which of them lie in an occurring window, and the items found by text."""
    words = Words(texts)
    change = np.zeros(len(words.starts) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for size, known in found.hashes.items():
        at, hashes = windows(words.hashes, words.owner, size)
        for first in at[np.isin(hashes, known)].tolist():
            if names := found.items.get(words.text(first, size)):  # equal words, not only equal hashes
                change[first] += 1
                change[first + size] -= 1
                items.setdefault(int(words.owner[first]), set()).update(names)
    return words, np.cumsum(change[:-1]) > 0, items


def without_hits(texts: pa.Array, words: Words, hit: np.ndarray, changed: set[int]) -> list[str | None]:
    """The texts without their runs of hit words; each run goes as a whole, with what stands between its words."""
    rest = texts.to_pylist()
    for k in changed:
        low, high = np.searchsorted(words.owner, [k, k + 1])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]).astype(np.int8)))
        raw, kept, at = rest[k].encode(), [], 0
        for first, past in edges.reshape(-1, 2) + low:
            kept.append(raw[at : words.starts[first] - words.offsets[k]])
            at = words.ends[past - 1] - words.offsets[k]
        rest[k] = b"".join([*kept, raw[at:]]).decode()
    return rest


def find_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_column: str = "text", item_column: str = "item_id", with_rest: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside benchmark windows), ``items`` found and ``contaminated`` to the documents.

    A window is ``size`` consecutive words of an item, case ignored; an item
    with fewer words is one window. Windows are held as a set of hashes in
    every task and each hit is verified word by word, so documents are not
    shuffled. If the items' text exceeds ``ITEM_BYTES``, the documents are
    scanned once for each block of items, and written in between. ``with_rest`` adds ``rest``, the text without the hit passages.
    ``keep`` names the other columns to return, all by default.

    Null and empty texts have no words; items without words, text or id are
    ignored; an item that is repeated counts once; repeated documents are each
    scanned; without items nothing is contaminated. Earlier columns named
    like a new one are replaced.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text")).dropna()
    (places,) = free_names(docs.columns, "hit_words")
    base = "n_words long, n_hit long, items array<string>, contaminated boolean"
    marked, before = docs, []
    for block, following in pairwise(chain(item_blocks(items, size), [None])):
        last = following is None
        schema = base + (", rest string" * with_rest if last else f", `{places}` array<int>")
        marked = with_text_columns(marked, text_column, schema, finder(block, size, last, with_rest), keep if last else None, beside=before)
        if not last:
            marked, before = written(marked, "benchmark-overlap"), ["items", places]
    return marked.drop(places)


def finder(block: list[tuple[str, str]], size: int, last: bool, with_rest: bool) -> Callable[..., list[pa.Array]]:
    """What a scan for one block of items adds to the texts, together with the items and hit words of the scans before it."""
    known: list[ItemWindows] = []  # made once in each task

    def find(texts: pa.Array, items: pa.Array | None = None, places: pa.Array | None = None) -> list[pa.Array]:
        if not known:
            known.append(ItemWindows(block, size))
        words, hit, found = scan(texts, known[0])
        first = np.searchsorted(words.owner, np.arange(len(texts) + 1))
        if items is not None:
            for k, (names, held) in enumerate(zip(items.to_pylist(), places.to_pylist())):
                if names:
                    found.setdefault(k, set()).update(names)
                    hit[first[k] + np.array(held)] = True
        n_hit = np.bincount(words.owner[hit], minlength=len(texts)).astype(np.int64)
        columns = [pa.array(np.diff(first)), pa.array(n_hit), pa.array([sorted(found.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())), pa.array(n_hit > 0)]
        if not last:
            ends = np.concatenate([[0], np.cumsum(n_hit)]).astype(np.int32)
            return [*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array((np.flatnonzero(hit) - first[words.owner[hit]]).astype(np.int32)))]
        return [*columns, pa.array(without_hits(texts, words, hit, set(found)), pa.string())] if with_rest else columns

    return find
