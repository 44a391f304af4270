"""Byte-level byte-pair encoding of whole texts, and decoding of the ids."""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gigstar.llm.columns import with_text_columns

#: How texts are split before encoding, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded parts that a worker remembers; when there are more, it starts anew.
REMEMBERED = 1_000_000


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one part: always merge the neighbours of lowest rank, the leftmost first.

    A segment tree over byte positions holds, for the live token that starts
    at each position, the rank of its pair with the next live token; its root
    is the leftmost lowest pair. A merge changes three leaves, so a part of n
    bytes takes O(n log n) steps, whatever its length.
    """
    size = len(part)
    width = 1 << max(0, size - 2).bit_length()
    none = 1 << 62
    find = ranks.get
    tree = [none] * (2 * width)
    for i in range(size - 1):
        rank = find(part[i : i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for k in range(width - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    while (low := tree[1]) < none:
        at = low % width
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        leaves = [(at, find(part[at : after[end]]) if end < size else None)]
        if gone < width:
            leaves.append((gone, None))
        if at:
            leaves.append((before[at], find(part[before[at] : end])))
        for leaf, rank in leaves:
            value = none if rank is None else rank * width + leaf
            k = width + leaf
            while tree[k] != value:
                tree[k] = value
                if k == 1:
                    break
                other = tree[k ^ 1]
                if other < value:
                    value = other
                k >>= 1
    ids, at = [], 0
    while at < size:
        ids.append(ranks[part[at : after[at]]])
        at = after[at]
    return ids


class Encoder(dict):
    """Maps each part of a text to its ids as little-endian 32-bit integers."""

    def __init__(self, rank_lines: bytes, pattern: str):
        super().__init__()
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.split = regex.compile(pattern).findall
        self.tokens = np.full(max(self.ranks.values()) + 1, b"", object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def __missing__(self, part: str) -> bytes:
        raw = part.encode()
        whole = self.ranks.get(raw)
        ids = [whole] if whole is not None else merge(raw, self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(raw) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@functools.lru_cache(maxsize=2)
def encoder(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(rank_lines, pattern)


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text", pattern: str = SPLIT_PATTERN, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) to the documents.

    Ids equal those of the tiktoken library without special tokens. Null
    texts are empty and have no ids; repeated rows are each encoded. ``keep``
    names the other columns to return, all by default. Nothing is shuffled.
    """
    lines = Path(rank_file).read_bytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        own = encoder(lines, pattern)
        ids = [own.encode(text.as_py() or "") for text in texts]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

    return with_text_columns(docs, text_column, "n_tokens long, ids binary", encode, keep, rows=1000)


def decode_ids(encoded: DataFrame, rank_file: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for; null ids give no bytes."""
    lines = Path(rank_file).read_bytes()

    def decode(column: pa.Array) -> list[pa.Array]:
        own = encoder(lines)
        return [pa.array([own.decode(ids.as_py() or b"") for ids in column], pa.binary())]

    return with_text_columns(encoded, "ids", "decoded binary", decode, keep, rows=1000)
