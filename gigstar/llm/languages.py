"""Language identification by mixtures of n-gram models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.llm.columns import with_text_columns
from gigstar.llm.text_arrays import LOWER, byte_class, utf8_bytes

#: Hashed byte trigrams are counted in this many bins.
BINS = 4096

#: What one more language must add to a document's log likelihood, as a multiple of the log of its length.
PENALTY = 3.0

#: Label of texts without letters.
UNDETERMINED = "und"

_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_FOLD = np.where(_LETTERS, LOWER, 32).astype(np.uint8)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Per text, how many trigrams of its letters fall into each bin; none cross texts.

    Texts of one or two bytes are taken with a space on both sides.
    """
    short = pc.less(pc.binary_length(texts), 3)
    data, offsets = utf8_bytes(pc.if_else(short, pc.binary_join_element_wise(" ", texts, " ", ""), texts))
    folded = _FOLD[data].astype(np.uint32)
    hashed = ((folded[:-2] * 961 + folded[1:-1] * 31 + folded[2:]) * np.uint32(2654435761)) >> np.uint32(20) if len(data) > 2 else np.zeros(0, np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    within = owner[: len(hashed)] == owner[2:]
    letters = (folded[:-2] != 32) | (folded[1:-1] != 32) | (folded[2:] != 32) if len(data) > 2 else within
    use = within & letters
    return np.bincount(owner[: len(hashed)][use] * BINS + hashed[use], minlength=len(texts) * BINS).reshape(-1, BINS)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Trigram probabilities of each learned language: ``rates`` has a row per bin and a column per language."""

    names: list[str]
    rates: np.ndarray

    def mixtures(self, counts: np.ndarray) -> np.ndarray:
        """Per document, the share of each language.

        Expectation maximisation first estimates shares over all languages.
        Then sets of the 1, 2, ... largest are fitted in turn, and a larger
        set is taken only while it raises the likelihood by more than its
        penalty.
        """
        counts = counts.astype(np.float32)
        total = np.maximum(counts.sum(1, keepdims=True), 1)

        def fit(shares: np.ndarray, steps: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own = counts[rows]
            for _ in range(steps):
                shares = shares * ((own / np.maximum(shares @ self.rates.T, 1e-30)) @ self.rates) / total[rows]
                shares /= np.maximum(shares.sum(1, keepdims=True), 1e-30)
            return shares, (own * np.log(np.maximum(shares @ self.rates.T, 1e-30))).sum(1)

        everyone = np.arange(len(counts))
        first, _ = fit(np.full((len(counts), len(self.names)), 1 / len(self.names), np.float32), 10, everyone)
        rank = np.argsort(np.argsort(-first, axis=1, kind="stable"), axis=1, kind="stable")
        best = (rank == 0).astype(np.float32)
        _, score = fit(best, 0, everyone)
        open_rows = everyone
        for size in range(2, len(self.names) + 1):
            start = np.where(rank[open_rows] < size, np.maximum(first[open_rows], 1e-3), 0)
            shares, likelihood = fit(start / start.sum(1, keepdims=True), 5, open_rows)
            better = likelihood - score[open_rows] > PENALTY * np.log(total[open_rows, 0] + 1)
            open_rows = open_rows[better]
            if not len(open_rows):
                break
            best[open_rows], score[open_rows] = shares[better], likelihood[better]
        return best


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the trigrams of all labelled texts by language; rows without a text or language are left out.

    Each task adds up its own counts first. What reaches the driver has a
    fixed size for each language, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                counts = ngram_counts(part.column(0))
                languages = np.array(part.column(1).to_pylist(), object)
                for name in set(languages.tolist()):
                    sums[name] = sums.get(name, 0) + counts[languages == name].sum(0)
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["lang", "bin", "n"])

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).dropna()
    table = rows.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    rates = np.full((BINS, len(names)), 0.5)
    rates[table["bin"].to_numpy(int), np.searchsorted(names, table["lang"].to_numpy(str)) if names else []] += table["n"].to_numpy(float)
    return LanguageModel(names, (rates / rates.sum(0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the main language ``lang_pred``, its share ``score`` and all shares as ``mixture`` to the documents.

    Null texts and texts without letters are ``und`` with score 0, and so is
    every text if no language was learned. Of equal shares the first language
    by name wins. Repeated rows are each labelled. ``keep`` names the other
    columns to return, all by default. Nothing is shuffled.
    """

    def identify(texts: pa.Array) -> list[pa.Array]:
        known = np.array([bool(model.names) and has_letter(text.as_py()) for text in texts], bool)
        shares = model.mixtures(ngram_counts(texts)) if model.names else np.zeros((len(texts), 1))
        top = shares.argmax(1)
        labels = [model.names[i] if ok else UNDETERMINED for i, ok in zip(top.tolist(), known.tolist())]
        scores = np.where(known, np.clip(shares[np.arange(len(texts)), top], 0, 1), 0).astype(float)
        mixture = [[(model.names[i], float(row[i])) for i in np.flatnonzero(row)] if ok else [] for row, ok in zip(shares, known)]
        return [pa.array(labels, pa.string()), pa.array(scores), pa.array(mixture, pa.map_(pa.string(), pa.float64()))]

    return with_text_columns(docs, text_column, "lang_pred string, score double, mixture map<string, double>", identify, keep, rows=64)
