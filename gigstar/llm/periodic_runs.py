"""Find and collapse stretches in which a text repeats the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gigstar.llm.columns import with_text_columns
from gigstar.llm.text_arrays import byte_class, utf8_bytes

SEPARATORS = byte_class((0x20, 0x20), (0x09, 0x0D))

#: A run has at least so many words, and at least so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3

#: Words in a row that must return before a lag is followed. Every run holds so many words that equal those one period before.
CONTEXT = 8

Run = tuple[int, int, int]


def words_of(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """All words of a batch, and where each text's words begin among them."""
    data, offsets = utf8_bytes(texts)
    inside = ~SEPARATORS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    held = np.concatenate([[0], np.cumsum(inside)])  # word bytes before each byte
    bounds = np.append(held[starts], held[-1]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, offsets)


def nearest_returns(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per context of 8, 16, 32, ... words: places whose context occurred before in the same text, and how far back.

    ``words`` are numbers that tell different words apart. Contexts double by
    pairing the numbers of their halves, so equal numbers always mean equal
    words. Places whose context is unique are left out of all longer ones.
    Only lags above half the context (for the shortest, all up to it) are
    given: inside a run, a context at least as long as the period returns
    first after exactly one period.
    """
    at, name, width = np.arange(len(words)), owner * (int(words.max(initial=0)) + 1) + words, 1
    while len(at):
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        if width >= CONTEXT:
            lag = np.zeros(len(at), np.int64)
            lag[order[1:][again]] = at[order[1:][again]] - at[order[:-1][again]]
            near = (lag > (width // 2 if width > CONTEXT else 0)) & (lag <= width)
            yield width, at[near], lag[near]
        number = np.empty(len(at), np.int64)
        number[order] = np.cumsum(np.concatenate([[0], ~again]))
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        at, number = at[repeated], number[repeated]
        second = np.full(len(words) + width, -1)
        second[at] = number
        after = second[at + width]
        whole = after >= 0
        whole[whole] = owner[at[whole]] == owner[at[whole] + width]
        at, name, width = at[whole], number[whole] * (len(words) + 1) + after[whole], 2 * width


def follow_lags(width: int, at: np.ndarray, lag: np.ndarray) -> Iterator[Run]:
    """Walk over the words once; a word that returns at the active lag lengthens its match, any other ends it.

    A match that ends is given out at once as (start, length, period) if it
    and the period before it are long enough.
    """
    first, last, active = 0, -2, 0
    for i, back in zip([*at.tolist(), -1], [*lag.tolist(), 0]):
        if i != last + 1 or back != active:
            length = active + last - first + width
            if active and length >= max(MIN_WORDS, MIN_PERIODS * active):
                yield first - active, length, active
            first, active = i, back
        last = i


def find_runs(words: np.ndarray, owner: np.ndarray) -> list[Run]:
    """All runs of a batch by start, then period; starts count from the batch's first word."""
    return sorted(run for found in nearest_returns(words, owner) for run in follow_lags(*found))


def collapse_runs(docs: DataFrame, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to the documents.

    A run is a stretch of words that repeats with a smallest period of q
    words, is at least 24 words and three periods long, and cannot be extended.
    ``runs`` lists start (word number from 0), length and period, by start and
    period; runs may overlap. ``collapsed`` is the text without the words that
    follow a run's first period, its words joined by one space. Words are
    compared exactly, white space is ASCII only.

    Null texts and texts without words have no runs and collapse to an empty
    text; repeated rows are each treated. ``keep`` names the other columns to
    return, all by default; columns named like a new one are replaced. Time
    grows with the number of words times its logarithm. Nothing is shuffled.
    """

    def collapse(texts: pa.Array) -> list[pa.Array]:
        words, begins = words_of(texts)
        counts = np.diff(begins)
        runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), counts))
        start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        kept = np.cumsum(edges[:-1]) == 0
        left = np.concatenate([[0], np.cumsum(kept)])[begins]
        lists = pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)).cast(pa.large_string()))
        collapsed = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
        own = np.searchsorted(begins, start, side="right") - 1
        fields = [pa.array(x) for x in (start - begins[own], length, period)]
        of_text = pa.array(np.searchsorted(start, begins).astype(np.int32))
        return [pa.array(counts), pa.ListArray.from_arrays(of_text, pa.StructArray.from_arrays(fields, ["start", "length", "period"])), collapsed]

    schema = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_text_columns(docs, text_column, schema, collapse, keep)
