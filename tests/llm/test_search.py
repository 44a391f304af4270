"""Top-k search against scoring every document."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import rows

from gigstar.llm import search
from gigstar.llm.packing import packed


def plain_search(held, queries, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    counts = {doc: Counter(split(text)) for doc, text in held}
    n = Counter(w for c in counts.values() for w in c)
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    found = {}
    for query, text in queries:
        scores = []
        for doc, c in counts.items():
            score = sum(math.log(1 + (len(counts) - n[w] + 0.5) / (n[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in sorted(set(split(text)) & set(c)))
            if score:
                scores.append((-round(score, 9), doc))
        found[query] = [(doc, -s) for s, doc in sorted(scores)[:k]]
    return {q: r for q, r in found.items() if r}


def found(docs, queries, k=10):
    result = {}
    for r in search.search(search.build_index(docs), queries, k).orderBy("query_id", "rank").collect():
        result.setdefault(r["query_id"], []).append((r["doc_id"], round(r["score"], 9)))
        assert r["rank"] == len(result[r["query_id"]])
    return result


def test_results_equal_those_of_scoring_everything(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]  # a few very frequent words
    held = rows() + [(1000 + k, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 90)))) for k in range(700)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in held], "doc_id long, text string, score double").repartition(3)
    queries = docs.filter("doc_id % 9 = 0")
    expected = plain_search(held, [(i, t) for i, t in held if i % 9 == 0], 10)
    assert found(docs, queries) == expected
    monkeypatch.setattr(search, "QUERY_WORDS", 500)  # in several blocks
    monkeypatch.setattr(search, "BLOCK_DOCS", 4)
    assert found(docs, queries) == expected


def test_empty_tables_and_the_documents_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    queries = docs.filter("doc_id % 20 = 0")
    held = [(r["doc_id"], r["text"]) for r in docs.collect()]
    expected = plain_search(held, [x for x in held if x[0] % 20 == 0], 10)
    got = found(docs, queries)
    assert got.keys() == expected.keys()
    for query, best in expected.items():
        assert [s for _, s in got[query]] == pytest.approx([s for _, s in best], abs=1e-8)
    assert found(docs, docs.limit(0)) == {} and found(docs.limit(0), queries) == {}


def test_estimates_leave_only_blocks_with_results_to_sum(monkeypatch):
    monkeypatch.setattr(search, "MATRIX_WORDS", 3)  # the other words are added up one by one
    rng = np.random.default_rng(3)
    times = rng.integers(0, 3, (8, 300)) * (rng.random((8, 300)) < 0.5)
    docs = np.concatenate([np.flatnonzero(t) for t in times])
    postings = packed(np.arange(300) * 7, np.full(300, 9, np.uint32), np.arange(8, dtype=np.uint64), (times > 0).sum(1).astype(np.uint16), docs.astype(np.uint16), times[times > 0].astype(np.uint32))
    shard = search.Shard(postings, np.arange(8, dtype=np.uint64), np.linspace(0.1, 3, 8), 9.0)
    queries = [np.array([0, 3, 7]), np.arange(8), np.array([5])]
    weights = np.linspace(0.1, 3, 8)[:, None] * times * 2.2 / (times + 1.2)
    for query, estimate in zip(queries, shard.estimates(queries)):
        exact = weights[query].sum(0)
        assert np.allclose(estimate, exact, rtol=shard.slack, atol=0)
        ids, scores = shard.best(query, 5, 0.0, estimate)
        expected = np.lexsort((np.arange(300), -exact.round(9)))[:5]
        assert np.allclose(scores, exact[expected]) and len(ids) == 5
