"""Count the tokens of whole texts without producing their ids."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gigstar.llm.columns import with_text_columns
from gigstar.llm.text_arrays import hash_runs, utf8_bytes

SPACE_MARK = "▁"


@functools.lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("this model has pieces that cross words, so texts cannot be counted word by word")
    return processor


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the parts that no piece crosses.

    A part is a run of spaces with the word after it. The model itself puts
    one space before what it encodes, so all parts but the first of a text
    start after their first space.
    """
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[filled]] = True
    at = np.flatnonzero(begins)
    owner = np.searchsorted(offsets, at, side="right") - 1
    ends = np.append(at[1:], len(data))
    return at + (at != offsets[owner]), ends, owner


def count_batch(model: bytes, texts: pa.Array) -> np.ndarray:
    """Tokens of each text: pieces of each distinct part once, joined to the parts of each text and summed."""
    processor = _processor(model)
    data, offsets = utf8_bytes(texts)
    if SPACE_MARK.encode() in memoryview(data).tobytes():  # the model writes spaces with this very mark
        texts = pa.array([(t or "").replace(SPACE_MARK, " ") for t in texts.to_pylist()], pa.string())
        data, offsets = utf8_bytes(texts)
    starts, ends, owner = pre_tokens(data, offsets)
    keys, first, of = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
    held = data.tobytes()
    parts = [held[s:e].decode() for s, e in zip(starts[first].tolist(), ends[first].tolist())]
    pieces = np.zeros(len(keys), np.int64)
    for k in range(0, len(parts), 10_000):
        some = parts[k : k + 10_000]
        pieces[k : k + len(some)] = [len(x) or 1 for x in processor.encode(some, num_threads=1)]  # a lone space is one piece
    return np.bincount(owner, weights=pieces[of], minlength=len(texts)).astype(np.int64)


def count_tokens(docs: DataFrame, model_file: str, text_column: str = "text", limit: int = 4096, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to the documents.

    Counts equal those of the sentencepiece library for the whole text,
    without begin, end or added special tokens. The pieces of each distinct
    pre-token are counted once per batch of documents, joined to the batch's
    pre-tokens by hash and summed per document, so nothing is shuffled and no
    text is held as ids. Null texts are empty and have 0 tokens; repeated
    rows are each counted. ``keep`` names the other columns to return, all by default.
    """
    model = Path(model_file).read_bytes()

    def count(texts: pa.Array) -> list[pa.Array]:
        n = count_batch(model, texts)
        return [pa.array(np.diff(utf8_bytes(texts)[1])), pa.array(n), pa.array(n > limit)]

    return with_text_columns(docs, text_column, "n_bytes long, n_tokens long, over_limit boolean", count, keep, rows=10_000)
