"""Removal of repeated passages against a dictionary of all strings."""

import os
import random

import pytest
from corpus_rows import rows

from gigstar.llm import repeated_passages
from gigstar.llm.repeated_passages import find_repeats, remove_repeats


def plain_removal(held, least):
    raw = {doc: (text or "").encode() for doc, text in held}
    first = {}
    for doc in sorted(raw):
        for k in range(len(raw[doc]) - least + 1):
            first.setdefault(raw[doc][k : k + least], doc)
    found = {}
    for doc, text in raw.items():
        gone = [False] * len(text)
        for k in range(len(text) - least + 1):
            if first[text[k : k + least]] < doc:
                gone[k : k + least] = [True] * least
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        found[doc] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return found


def removed(docs, least=50):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs, least).collect()}


@pytest.mark.parametrize("least", [50, 33])
def test_removal_equals_that_of_all_strings(spark, least):
    rng = random.Random(least)
    pool = ["".join(rng.choices("abcdé ", k=rng.randrange(20, 300))) for _ in range(25)]  # made-up passages
    held = rows()
    for k in range(150):
        parts = ["".join(rng.choices("abcdefgh ", k=rng.randrange(60))) if rng.random() < 0.5 else rng.choice(pool)[rng.randrange(15) :] for _ in range(rng.randrange(8))]
        held.append((1000 - 3 * k, "".join(parts)))
    held += [(2000, "ab" * 400), (2001, "ba" * 300), (2002, pool[0] * 3)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in held], "doc_id long, text string, start int").repartition(4)
    assert removed(docs, least) == plain_removal(held, least)


def test_tables_and_nothing(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    assert removed(docs) == plain_removal([(r["doc_id"], r["text"]) for r in docs.collect()], 50)
    assert removed(docs.limit(0)) == {}


def test_all_occurrences_of_a_repeat_are_given(spark):
    passage = "a passage that is long enough to be found in all of the texts, twice in one"
    held = {4: "x" + passage, 2: "y" + passage + "z" + passage, 9: passage + "w"}
    places = {(4, 1), (2, 1), (2, 2 + len(passage)), (9, 0)}
    groups = {}
    for r in find_repeats(spark.createDataFrame(list(held.items()), "doc_id long, text string"), 50).collect():
        groups.setdefault(r["repeat"], set()).add((r["id"], r["start"], r["length"], r["first"]))
    covered = set()
    for found in groups.values():
        assert len({held[i][s : s + n] for i, s, n, _ in found}) == 1 and len(found) > 1
        assert {f for *_, f in found} == {min(i for i, *_ in found)}
        if len(found) == len(places):
            offset = next(s for i, s, *_ in found if i == 9)
            assert {(i, s - offset) for i, s, *_ in found} == places
            covered.update(range(offset, offset + next(n for *_, n, _ in found) - 49))
    assert covered == set(range(len(passage) - 49))  # every string of 50 bytes is in a group with all its places


def test_no_task_receives_all_texts_beside_a_common_passage(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 100, raising=False)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 1 << 13)
    rng = random.Random(3)
    passage = "a made-up passage that stands in every one of the documents, with other text on both sides"
    held = [(k, "".join(rng.choices("abcdefgh ", k=60)) + passage + "".join(rng.choices("abcdefgh ", k=60))) for k in range(1200)]
    docs = spark.createDataFrame(held, "doc_id long, text string").repartition(4)
    apply, folder = type(docs).mapInArrow, str(tmp_path)

    def watched(df, function, schema):
        if "packed" not in df.columns:
            return apply(df, function, schema)

        def noted(batches):
            sizes = {}

            def passing():
                for batch in batches:
                    for part, blob in zip(batch.column("part").to_pylist(), batch.column("packed").to_pylist()):
                        sizes[part] = sizes.get(part, 0) + len(blob)
                    yield batch

            yield from function(passing())
            for part, size in sizes.items():
                with open(f"{folder}/{part}", "w") as file:
                    file.write(str(size))

        return apply(df, noted, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    assert removed(docs) == plain_removal(held, 50)
    sizes = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert max(sizes) < sum(sizes) / 8


def test_copies_in_other_tasks_are_sent_without_their_text(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 1 << 13)
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000))  # made-up text
    held = [(k, text) for k in range(12)]
    docs = spark.createDataFrame(held, "doc_id long, text string").repartition(12, "doc_id")
    apply, folder = type(docs).mapInArrow, str(tmp_path)

    def watched(df, function, schema):
        def noted(batches):
            for batch in batches:
                with open(f"{folder}/{random.SystemRandom().getrandbits(64)}", "w") as file:
                    file.write(str(sum(map(len, batch.column("packed").to_pylist()))))
                yield batch

        return apply(df, (lambda batches: function(noted(batches))) if "packed" in df.columns else function, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    assert removed(docs) == plain_removal(held, 50)
    assert 0 < sum(int(file.read_text()) for file in tmp_path.iterdir()) < 0.8 * len(text) * len(held)


def test_documents_that_are_all_equal(spark):
    text = "made-up text of two documents that differ in nothing but their ids, so no runs are left to compare"
    found = find_repeats(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    assert {r["id"] for r in found} == {1, 2} and {r["first"] for r in found} == {1}
