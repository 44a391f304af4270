"""Align the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.llm.byte_pairs import SPLIT_PATTERN
from gigstar.llm.columns import with_text_columns
from gigstar.llm.sentence_pieces import PieceModel, encode_batch, piece_model
from gigstar.llm.storage import written

ALIGNED = "n_a long, n_b long, n_groups long, n_overlaps long, groups string, links array<long>"


def byte_level_characters() -> dict[str, int]:
    """The bytes that a byte-level vocabulary writes as printable characters."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelModel:
    """A byte-level BPE vocabulary file (JSON) without its special tokens."""

    def __init__(self, vocabulary: bytes):
        held = json.loads(vocabulary)
        special = {t["content"] for t in held["added_tokens"]}
        chars = byte_level_characters()
        ranks = {bytes(chars[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.surface = np.full(max(ranks.values()) + 1, b"", object)
        for token, i in ranks.items():
            self.surface[i] = token
        self.library = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode_ordinary(text) for text in texts]


@functools.lru_cache(maxsize=2)
def byte_level_model(vocabulary: bytes) -> ByteLevelModel:
    """One model for all tasks of a worker."""
    return ByteLevelModel(vocabulary)


@functools.lru_cache(maxsize=4)
def token_sizes(model: ByteLevelModel | PieceModel) -> np.ndarray:
    """Bytes of each token."""
    return np.array([len(token) for token in model.surface], np.int64)


def token_table(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """All tokens of a batch: document, id, first byte and the byte after the last one, counted over the batch."""
    flat = np.concatenate([np.zeros(0, np.int64), *ids])
    end = np.cumsum(sizes[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": flat, "start": end - sizes[flat], "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of tokens that share a byte.

    Of two overlapping tokens, one starts inside the other or with it. So each
    token looks up the other side's last token that starts no later than
    itself; both directions together give every pair. Places are counted over
    the batch and both sides spell the same bytes, so none is found in another document.
    """
    a_start, b_start = a["start"].to_numpy(), b["start"].to_numpy()
    of_a = np.searchsorted(b_start, a_start, side="right") - 1
    of_b = np.searchsorted(a_start, b_start, side="right") - 1
    # Tokens that start together found each other twice.
    once = np.flatnonzero(a_start != b_start[of_a])
    return np.concatenate([once, of_b]), np.concatenate([of_a[once], np.arange(len(b))])


@functools.lru_cache(maxsize=4)
def marked_numbers(last: str, size: int) -> np.ndarray:
    """The numbers below ``size`` as text, followed by a comma (first row) or by ``last`` (second row)."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in (",", last)], object)


def written_groups(a: pd.DataFrame, b: pd.DataFrame, a_ends: np.ndarray, b_ends: np.ndarray, docs: int) -> list[str]:
    """Per document ``a1,a2|b1;a3|b2,b3``; ``a_ends`` and ``b_ends`` mark each group's last token."""
    texts = np.full(len(a) + len(b), "", object)
    doc = np.zeros(len(texts), np.int64)
    group = [np.cumsum(ends) - ends for ends in (a_ends, b_ends)]
    sizes = [np.bincount(g, minlength=int(a_ends.sum())) for g in group]
    before_b = (np.cumsum(sizes[1]) - sizes[1])[group[0]]
    upto_a = np.cumsum(sizes[0])[group[1]]
    for tokens, ends, last, at in ((a, a_ends, "|", np.arange(len(a)) + before_b), (b, b_ends, ";", np.arange(len(b)) + upto_a)):
        size = 1 << int(tokens["id"].max() if len(tokens) else 0).bit_length()
        texts[at] = marked_numbers(last, size)[ends.astype(np.int64), tokens["id"]]
        doc[at] = tokens["doc"]
    bounds = np.searchsorted(doc, np.arange(docs + 1)).tolist()
    held = texts.tolist()
    return ["".join(held[s:e])[:-1] for s, e in zip(bounds, bounds[1:])]


def align_batch(own: ByteLevelModel, piece_file: bytes, texts: pa.Array) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for a batch of texts."""
    pieces = piece_model(piece_file)
    held = [text or "" for text in texts.to_pylist()]
    a_ids = [np.array(x, np.int64) for x in own.encode([f" {text}" if text else "" for text in held])]
    b_ids = [x.values.to_numpy().astype(np.int64) for x in encode_batch(pieces, pa.array(held, pa.string()))]
    for k, text in enumerate(held):
        raw = f" {text}".encode()
        if any(b"".join(model.surface[ids[k]].tolist()) != raw for model, ids in ((own, a_ids), (pieces, b_ids))):
            a_ids[k] = b_ids[k] = np.zeros(0, np.int64)
    a, b = (token_table(ids, token_sizes(model)) for model, ids in ((own, a_ids), (pieces, b_ids)))
    of_a, of_b = overlaps(a, b)
    doc, a_end, b_end = (t[c].to_numpy() for t, c in ((a, "doc"), (a, "end"), (b, "end")))
    shared = np.bincount(doc[of_a], minlength=len(held))
    together = a_end[of_a] == b_end[of_b]
    of_a, of_b = np.sort(of_a[together]), np.sort(of_b[together])
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[of_a] = b_last[of_b] = True
    groups = written_groups(a, b, a_last, b_last, len(held))
    links = a["id"].to_numpy()[of_a] << 32 | b["id"].to_numpy()[of_b]
    bounds = np.searchsorted(doc[of_a], np.arange(len(held) + 1))
    counts = [np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids)]
    pa.default_memory_pool().release_unused()
    return [*map(pa.array, (*counts, np.diff(bounds), shared)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(links))]


def align_tokens(docs: DataFrame, vocabulary_file: str, piece_file: str, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add how the tokens of a byte-level vocabulary (A) and a sentence-piece model (B) fit together.

    Both encode the text with one space before it, without special tokens.
    New columns: ``n_a`` and ``n_b`` count tokens; ``n_groups`` the groups
    into which the places cut the text where tokens of both end;
    ``n_overlaps`` the pairs of tokens that share a byte; ``groups`` lists the
    ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds per group its last tokens,
    which end together, as A's id times 2**32 plus B's. ``n_links`` counts
    them; ``count_sum`` sums how often each link's two ids are linked in all
    documents; ``n_best`` counts the links for which no other A id is linked
    to the B id more often.

    Texts that are null, empty, or that one side's tokens do not spell exactly
    have no tokens: zeros and empty values. Repeated rows are each aligned and
    counted. ``keep`` names the other columns to return, all by default;
    columns named like a new one are replaced.

    The aligned documents are written once. Of two linked tokens, one ends
    with the other, so the distinct pairs are fewer than the bytes of both
    vocabularies, however many documents there are; their counts go to every task.
    """
    vocabulary, model = Path(vocabulary_file).read_bytes(), Path(piece_file).read_bytes()

    def align(texts: pa.Array) -> list[pa.Array]:
        return align_batch(byte_level_model(vocabulary), model, texts)

    # Tables of all tokens take much memory, so few texts are aligned at a time.
    aligned = written(with_text_columns(docs, text_column, ALIGNED, align, keep, rows=80), "aligned", block_mb=16)
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    link, count = (found[c].to_numpy() for c in ("link", "count"))
    highest = np.zeros(int((link & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, link & 0xFFFFFFFF, count)
    best = count == highest[link & 0xFFFFFFFF]

    def rate(links: pa.Array) -> list[pa.Array]:
        at = np.searchsorted(link, links.flatten().to_numpy())
        sizes = np.diff(links.offsets.to_numpy())
        doc = np.repeat(np.arange(len(links)), sizes)
        sums = np.concatenate([[0], np.cumsum(count[at])])
        bounds = links.offsets.to_numpy() - links.offsets[0].as_py()
        return [*map(pa.array, (sizes.astype(np.int64), np.bincount(doc[best[at]], minlength=len(links)), np.diff(sums[bounds])))]

    return with_text_columns(aligned, "links", "n_links long, n_best long, count_sum long", rate)
