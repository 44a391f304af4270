"""Encode whole texts as the ids of a byte-pair sentence-piece model, and decode the ids."""

from __future__ import annotations

import codecs
import functools
import heapq
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from gigstar.llm.columns import with_text_columns
from gigstar.llm.text_arrays import utf8_bytes

SPACE_MARK = "▁"

#: Symbols in a word above which it is merged on its own: rounds over it would take time in the square of its length.
LONG_WORD = 1024

_NONE = np.iinfo(np.int64).max

codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the given stretches, one stretch after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class PieceModel:
    """The vocabulary as arrays: which two symbols merge, at which rank, into which symbol.

    Symbols are the pieces by their id, then the characters that occur in
    pieces without being one. All other characters share the last symbol,
    which never merges.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("  a ﬁ\t") != "▁▁▁a▁ﬁ\t":
            raise ValueError("only models that keep texts as they are and put one space before them are supported")
        size = library.get_piece_size()
        text = [library.id_to_piece(i) for i in range(size)]
        bytes_ = [i for i in range(size) if library.is_byte(i)]
        special = [i for i in range(size) if library.is_control(i) or library.is_unknown(i)]
        symbol = {text[i]: i for i in sorted(set(range(size)) - {*bytes_, *special})}
        rank = {piece: -library.get_score(i) for piece, i in symbol.items()}
        for char in sorted({c for piece in rank for c in piece} - set(symbol)):
            symbol[char] = len(text)
            text.append(char)
        self.pieces, self.other = size, len(text)

        self.of_char = np.full(0x110000, self.other, np.int64)
        for piece, i in symbol.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        order = {r: k for k, r in enumerate(sorted(set(rank.values())))}
        splits = {}
        # A merge is lonely if its result can go on to merge at the same or a lower rank, before its equals elsewhere.
        self.lonely = np.zeros(self.other + 1, bool)
        for piece, r in rank.items():
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                if left in symbol and right in symbol:
                    splits[symbol[left] << 32 | symbol[right]] = (order[r], symbol[piece])
                for part in (left, right):
                    if rank.get(part, -np.inf) >= r:
                        self.lonely[symbol[part]] = True
        self.splits = splits
        self.keys = np.array(sorted(splits), np.int64)
        self.ranks, self.products = np.array([splits[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T

        self.byte_ids = np.zeros(256, np.int64)
        self.surface = np.array([t.replace(SPACE_MARK, " ").encode() for t in text], object)
        for i in bytes_:
            self.byte_ids[int(text[i][3:5], 16)] = i
            self.surface[i] = bytes([int(text[i][3:5], 16)])
        for i in special:
            self.surface[i] = b"" if library.is_control(i) else library.decode([i]).encode()
        self.marked = np.array([t.startswith(SPACE_MARK) for t in text])

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each two symbols; the rank is ``_NONE`` if they don't merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return np.where(found, self.ranks[at], _NONE), self.products[at]


def merge_words(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Merge the symbols of many words at once; merged-away symbols become -1.

    ``word`` numbers the word of each symbol. In a round, every word merges
    the pair of lowest rank at all its places, from the left; only where the
    result could merge on before the next place is reached, just the leftmost.
    Then the arrays close up, and words without a pair left leave them.
    """
    done = np.full(len(symbols), -1, np.int64)
    at = np.arange(len(symbols))
    rank, product = model.pairs(symbols[:-1], symbols[1:])
    rank, product = np.append(np.where(word[1:] == word[:-1], rank, _NONE), _NONE), np.append(product, 0)
    while len(symbols):
        begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lengths = np.diff(np.append(begins, len(word)))
        low = np.minimum.reduceat(rank, begins)
        live = np.repeat(low < _NONE, lengths)
        done[at[~live]] = symbols[~live]
        lowest = np.flatnonzero((rank == np.repeat(low, lengths)) & live)
        if not len(lowest):
            break
        number = np.arange(len(lowest))
        new_run = np.concatenate([[True], np.diff(lowest) > 1])
        in_run = number - np.maximum.accumulate(np.where(new_run, number, 0))
        first = np.concatenate([[True], word[lowest[1:]] != word[lowest[:-1]]])
        merged = lowest[np.where(model.lonely[product[lowest]], first, in_run % 2 == 0)]
        symbols[merged] = product[merged]
        live[merged + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[merged] = True
        symbols, word, at, rank, product, changed = (x[live] for x in (symbols, word, at, rank, product, changed))
        changed[:-1] |= changed[1:]
        here = np.flatnonzero(changed)
        after = np.minimum(here + 1, len(symbols) - 1)
        ranks, product[here] = model.pairs(symbols[here], symbols[after])
        rank[here] = np.where((after > here) & (word[after] == word[here]), ranks, _NONE)
    return done


def merge_long_word(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """The same for one word, with its pairs in a heap by rank and place."""
    held, find = symbols.tolist(), model.splits.get
    after, before = list(range(1, len(held) + 1)), list(range(-1, len(held) - 1))
    heap = [(*found, i, i + 1, a, b) for i, (a, b) in enumerate(zip(held, held[1:])) if (found := find(a << 32 | b))]
    heap = [(rank, i, j, a, b, product) for rank, product, i, j, a, b in heap]
    heapq.heapify(heap)
    while heap:
        _, i, j, a, b, product = heapq.heappop(heap)
        if held[i] != a or held[j] != b or after[i] != j:
            continue
        held[i], held[j] = product, -1
        after[i] = after[j]
        if after[i] < len(held):
            before[after[i]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y < len(held) and (found := find(held[x] << 32 | held[y])):
                heapq.heappush(heap, (found[0], x, y, held[x], held[y], found[1]))
    return np.array(held, np.int64)


def encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words back to back, and the number of ids of each word."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer(utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    symbols = model.of_char[chars]
    word = np.repeat(np.arange(len(words)), lengths)
    long = lengths > LONG_WORD
    short = ~long[word]
    merged = np.empty_like(symbols)
    merged[short] = merge_words(model, symbols[short], word[short])
    ends = np.cumsum(lengths)
    for k in np.flatnonzero(long).tolist():
        own = slice(ends[k] - lengths[k], ends[k])
        merged[own] = merge_long_word(model, symbols[own])
    left = merged >= 0
    ids, chars, word = merged[left], chars[left], word[left]
    # Characters without a piece are written as their bytes.
    bare = ids >= model.pieces
    sizes = np.where(bare, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), 1)
    raw = np.frombuffer(chars[bare].tobytes().decode("utf-32-le").encode(), np.uint8)
    ids = np.repeat(ids, sizes)
    ids[np.repeat(bare, sizes)] = model.byte_ids[raw]
    return ids, np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64)


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Ids of each text. Every distinct word with the spaces before it is encoded once."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE_MARK, " ")
    space, nothing = (pa.scalar(x, texts.type) for x in (" ", ""))
    spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
    data, offsets = utf8_bytes(spaced)
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    marked = pc.replace_substring(parts.dictionary, " ", SPACE_MARK)
    ids, sizes = encode_words(model, marked)
    own = parts.indices.to_numpy()
    lengths = sizes[own]
    before = np.concatenate([[0], np.cumsum(lengths)])
    counts = before[np.searchsorted(starts, offsets)]
    values = ids[gather((np.cumsum(sizes) - sizes)[own], lengths)]
    return pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), pa.array(values.astype(np.int32)))


def decode_batch(model: PieceModel, column: pa.ListArray) -> list[str]:
    """The text of each list of ids; bytes that form no character become U+FFFD one by one."""
    texts = []
    for ids in column:
        ids = np.asarray(ids.values, np.int64) if ids.is_valid else np.zeros(0, np.int64)
        raw = b"".join(model.surface[ids].tolist())
        spoken = ids[model.surface[ids] != b""]
        if len(spoken) and model.marked[spoken[0]]:
            raw = raw[1:]  # the space that was put before the text
        texts.append(raw.decode("utf-8", "replace-each-byte"))
    return texts


@functools.lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model for all tasks of a worker."""
    return PieceModel(model)


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (array of int) to the documents.

    Ids equal those of the sentencepiece library for the whole text, without
    begin and end ids. Null and empty texts have no ids; repeated rows are
    each encoded. ``keep`` names the other columns to return, all by default;
    columns named like a new one are replaced. Nothing is shuffled.
    """
    model = Path(model_file).read_bytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encode_batch(piece_model(model), texts)
        return [pc.list_value_length(ids).cast(pa.int64()), ids]

    return with_text_columns(docs, text_column, "n_tokens long, ids array<int>", encode, keep, rows=1000)


def decode_ids(encoded: DataFrame, model_file: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that the ``ids`` of each row stand for; null ids give an empty text."""
    model = Path(model_file).read_bytes()

    def decode(column: pa.Array) -> list[pa.Array]:
        return [pa.array(decode_batch(piece_model(model), column), pa.string())]

    return with_text_columns(encoded, "ids", "decoded string", decode, keep)
