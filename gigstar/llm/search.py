"""Exact top-k search by BM25 over an inverted index, with block-max pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigstar.llm.packing import packed, unpacked
from gigstar.llm.storage import written
from gigstar.llm.text_arrays import LOWER, byte_class, distinct, hash_runs, runs, utf8_bytes

BETWEEN_WORDS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

#: BM25's saturation of repeated words and its weight of document length.
K1, B = 1.2, 0.75

#: Documents per shard; their number fits beside a 51-bit word in 64 bits.
SHARD_DOCS = 1 << 13

#: Documents that share one upper bound per word.
BLOCK_DOCS = 128

#: The most frequent words of a shard, up to this many, are scored for many queries at once by a matrix product.
MATRIX_WORDS = 1024

#: Queries whose scores are estimated together.
QUERIES_AT_ONCE = 256

#: Words of the queries that are run at a time; the query set is searched in as many blocks as it needs.
QUERY_WORDS = 4_000_000

_U = np.uint64


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """51-bit hashes of all words, and their texts."""
    data, offsets = utf8_bytes(texts)
    data = LOWER[data]
    starts, ends, owner = runs(data, offsets, BETWEEN_WORDS)
    return hash_runs(data, starts, ends) >> _U(13), owner


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """An inverted index with a row per shard of at most 8192 documents, written once.

    A shard holds its documents' ids and lengths, its distinct words, and for
    each word the documents and how often they have it. Documents are indexed
    where they are read, without a shuffle. Null texts have no words; rows without an id are left out.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), SHARD_DOCS):
                part = batch.slice(k, SHARD_DOCS)
                words, owner = _words(part.column(1))
                keys = np.sort(words << _U(13) | owner.astype(np.uint64))
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
                times, keys = np.diff(np.append(first, len(keys))), keys[first]
                terms = keys >> _U(13)
                starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(keys) else first
                postings = packed(part.column(0).to_numpy().astype(np.int64), np.bincount(owner, minlength=len(part)).astype(np.uint32), terms[starts], np.diff(np.append(starts, len(keys))).astype(np.uint16), (keys & _U(8191)).astype(np.uint16), times.astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array([len(part)], pa.int64()), pa.array([len(words)], pa.int64()), pa.array([postings], pa.binary())], ["n_docs", "n_words", "postings"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    return written(source.mapInArrow(index, "n_docs long, n_words long, postings binary"), "search-index")


class Shard:
    """A shard's postings of the given words with their BM25 scores, by word and block of documents."""

    def __init__(self, postings: bytes, wanted: np.ndarray, weights: np.ndarray, mean_length: float):
        self.ids, lengths, terms, sizes, docs, times = unpacked(postings, np.int64, np.uint32, np.uint64, np.uint16, np.uint16, np.uint32)
        found = np.searchsorted(terms, wanted)
        have = np.flatnonzero(terms[np.minimum(found, len(terms) - 1)] == wanted) if len(terms) else found[:0]
        sizes = sizes.astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        counts = sizes[found[have]]
        at = expand(starts[found[have]], counts)
        self.docs, times = docs[at].astype(np.int64), times[at].astype(float)
        word = np.repeat(have, counts)
        damped = K1 * (1 - B + B * lengths[self.docs] / mean_length)
        self.scores = weights[word] * times * (K1 + 1) / (times + damped)
        blocks = self.docs // BLOCK_DOCS
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (blocks[1:] != blocks[:-1])]) if len(word) else np.zeros(0, bool)
        self.starts = np.flatnonzero(new)
        self.counts = np.diff(np.append(self.starts, len(word)))
        self.blocks = blocks[self.starts]
        self.first = _upto(np.bincount(word[self.starts], minlength=len(wanted)))
        self.n_blocks = -(-len(self.ids) // BLOCK_DOCS)
        held = np.bincount(word, minlength=len(wanted))
        self.postings = _upto(held)
        frequent = np.flatnonzero(held * 20 > len(self.ids))
        frequent = frequent[np.argsort(-held[frequent], kind="stable")[:MATRIX_WORDS]]
        self.row = np.full(len(wanted), -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), len(self.ids)), np.float32)
        for row, w in enumerate(frequent):
            at = slice(self.postings[w], self.postings[w + 1])
            self.matrix[row, self.docs[at]] = self.scores[at]
        self.slack = (len(frequent) + 4) * 2.0**-23  # no estimate is further off, as all scores are positive

    def estimates(self, queries: list[np.ndarray]) -> np.ndarray:
        """Scores of all documents for each query, exact but for rounding: at most ``slack`` of the score."""
        words, owner = np.concatenate(queries), np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        row = self.row[words]
        asked = np.zeros((len(queries), len(self.matrix)), np.float32)
        asked[owner[row >= 0], row[row >= 0]] = 1
        words, owner = words[row < 0], owner[row < 0]
        counts = self.postings[words + 1] - self.postings[words]
        at = expand(self.postings[words], counts)
        size = len(self.ids)
        rest = np.bincount(np.repeat(owner * size, counts) + self.docs[at], self.scores[at], len(queries) * size)
        return rest.reshape(len(queries), size) + asked @ self.matrix

    def best(self, query: np.ndarray, k: int, least: float, estimate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the documents that may be among the query's ``k`` best, given that ``k`` others reach ``least``.

        The query's ``k``-th best estimate in the shard raises the threshold;
        blocks whose best estimate stays below it are not summed.
        """
        if len(estimate) > k:
            least = max(least, float(np.partition(estimate, -k)[-k]) * (1 - 2 * self.slack))
        bounds = np.maximum.reduceat(estimate, np.arange(0, len(estimate), BLOCK_DOCS)) * (1 + 2 * self.slack)
        chosen = (bounds >= least) & (bounds > 0)
        low = self.first[query]
        entries = expand(low, self.first[query + 1] - low)
        use = entries[chosen[self.blocks[entries]]]
        at = expand(self.starts[use], self.counts[use])
        sums = np.bincount(self.docs[at], self.scores[at], len(self.ids))
        docs = np.flatnonzero((sums >= least) & (sums > 0))
        keep = np.lexsort((self.ids[docs], -sums[docs]))[:k]
        return self.ids[docs[keep]], sums[docs[keep]]


def _upto(counts: np.ndarray) -> np.ndarray:
    """Where each of the ranges that follow one another begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and have ``counts`` members."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each query the ``k`` best documents of the index: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A query's words count once each; case is ignored. Every shard is searched on its own with
    document frequencies and the mean length of the whole index, so merging the shards'
    best gives exactly the best of all. Of equal scores the smaller id comes first.
    Only documents that share a word with the query are returned, so a null or empty query has no result.
    Queries are sent to the tasks in blocks of a fixed number of words. Query ids are distinct integers.
    """
    spark = index.sparkSession
    n_docs, n_words = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SHARD_DOCS):
                part = batch.slice(start, SHARD_DOCS)
                words, owner = _words(part.column(1))
                keys = distinct(owner.astype(np.uint64) << _U(51) | words)
                cuts = np.searchsorted(keys >> _U(51), np.arange(len(part) + 1))
                keys &= _U((1 << 51) - 1)
                lists = [keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(cuts).astype(np.int64)), pa.array(lists, pa.binary())], ["query_id", "n", "words"])

    asked = queries.select(F.col(id_column).cast("long").alias("query_id"), F.col(text_column).alias("text")).filter("query_id is not null")
    asked = written(asked.mapInArrow(describe, "query_id long, n long, words binary").filter("n > 0"), "queries")
    n_blocks = -(-(asked.agg(F.sum("n")).first()[0] or 0) // QUERY_WORDS)
    results = []
    for block in range(n_blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block).toPandas()
        results.append(written(_search_block(index, rows["query_id"].to_numpy(np.int64), [np.frombuffer(w, np.uint64) for w in rows["words"]], n_docs, n_words / max(n_docs, 1), k), "search-results"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search_block(index: DataFrame, names: np.ndarray, words: list[np.ndarray], n_docs: int, mean_length: float, k: int) -> DataFrame:
    context = index.sparkSession.sparkContext
    wanted = distinct(np.concatenate(words)) if words else np.zeros(0, np.uint64)
    known = context.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for postings in batch.column(0):
                _, _, terms, sizes, _, _ = unpacked(postings.as_py(), np.int64, np.uint32, np.uint64, np.uint16, np.uint16, np.uint32)
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, known.value), len(terms) - 1)
                    total += np.where(terms[at] == known.value, sizes[at], 0)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["word", "n"])

    frequencies = index.select("postings").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(wanted))
    n[frequencies["word"].to_numpy(int)] = frequencies["n"].to_numpy(float)
    shared = context.broadcast((np.log1p((n_docs - n + 0.5) / (n + 0.5)), names, [np.searchsorted(wanted, w) for w in words]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, names, asked = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked)
        for batch in batches:
            for postings in batch.column(0):
                shard = Shard(postings.as_py(), known.value, weights, mean_length)
                for start in range(0, len(asked), QUERIES_AT_ONCE):
                    estimates = shard.estimates(asked[start : start + QUERIES_AT_ONCE])
                    highest = estimates.max(axis=1) * (1 + 2 * shard.slack)
                    least = np.array([s.min() if len(s) == k else 0.0 for _, s in best[start : start + QUERIES_AT_ONCE]])
                    for i in np.flatnonzero((highest >= least) & (highest > 0)):
                        docs, scores = best[start + i]
                        new_docs, new_scores = shard.best(asked[start + i], k, float(least[i]), estimates[i])
                        docs, scores = np.concatenate([docs, new_docs]), np.concatenate([scores, new_scores])
                        keep = np.lexsort((docs, -scores))[:k]
                        best[start + i] = docs[keep], scores[keep]
        sizes = [len(docs) for docs, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, sizes)), pa.array(np.concatenate([d for d, _ in best])), pa.array(np.concatenate([s for _, s in best]))], ["query_id", "doc_id", "score"])

    found = index.select("postings").mapInArrow(find, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
