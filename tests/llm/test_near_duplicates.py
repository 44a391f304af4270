"""The Jaccard join against a comparison of all pairs."""

import os
import random
from itertools import combinations

import numpy as np
from corpus_rows import rows

from gigstar.llm import near_duplicates
from gigstar.llm.components import connected_components


def plain_groups(held):
    sets = {}
    for doc, text in held:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(4000)]
    held = rows()
    shared = " ".join(rng.choices(vocabulary, k=30))  # a passage in many made-up documents
    for family in range(30):
        base = rng.choices(vocabulary, k=rng.choice([3, 4, 5, 6, 9, 12, 40, 120]))
        for _ in range(rng.choice([1, 2, 3, 25])):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            held.append((len(held) * 7 % 1009 + 1000, " ".join(text) + (" " + shared if family % 3 == 0 else "")))
    docs = spark.createDataFrame([(i, t, 1) for i, t in held], "doc_id long, text string, n int").repartition(3)
    expected = plain_groups(held)
    assert len({root for _, root in expected.values()}) < len(held) - 50
    for least in (8, 3, 10**9):  # with some, most and no shingles in the frequent classes
        monkeypatch.setattr(near_duplicates, "FREQUENT_AT_LEAST", least)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group_near_duplicates(docs).collect()}
        assert got == expected


def test_groups_of_a_table_and_of_nothing(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == plain_groups([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    chain = list(zip(order, order[1:]))
    star = [(500, k) for k in range(501, 560)] + [(559, 559), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(200)}, **{k: 500 for k in range(500, 560)}}
