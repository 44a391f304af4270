"""Operators whose results can be stated row by row, against plain versions of the same rules."""

import base64
import gzip
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from corpus_rows import WORDS, rows
from pyspark.sql import functions as F

from gigstar.llm import benchmark_overlap, byte_pairs, languages, queries, repeated_lines, sharding, token_counts, web_archives

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows()], "doc_id long, text string, id string, n long")


@pytest.fixture(scope="module")
def table(spark):
    return spark.read.parquet(f"{TABLES}/documents.parquet")


def texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}


def test_token_counts_equal_the_library(docs, table):
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for df in (docs, table):
        expected = {i: (len(t.encode()), len(library.encode(t))) for i, t in texts(df).items()}
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(df, model).collect()}
        assert got == expected


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, table):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for df in (docs, table):
        got = byte_pairs.decode_ids(byte_pairs.encode_texts(df, path), path).collect()
        held = texts(df)
        assert len(got) == len(held)
        for r in got:
            text = held[r["doc_id"]]
            assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
            assert (bytes(r["decoded"]), r["n_tokens"]) == (text.encode(), len(r["ids"]) // 4)


def plain_overlap(held, items, size=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    found = {}
    for doc, text in held.items():
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            if item is None or not w:
                continue
            n = min(size, len(w))
            for window in {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}:
                for k in range(len(own) - n + 1):
                    if tuple(own[k : k + n]) == window:
                        hit.update(range(k, k + n))
                        names.add(str(item))
        found[doc] = (len(own), len(hit), sorted(names))
    return found


def test_benchmark_overlap(spark, docs, table):
    own = [(1, " ".join(WORDS[2:14])), (2, "One, TWO three"), (3, ""), (None, "a"), (4, None), (11, "three"), (2, "One, TWO three"), (5, "été œuvre")]
    items = spark.createDataFrame(own, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap.find_overlap(docs, items).collect()}
    assert got == plain_overlap(texts(docs), own)
    assert any(n for _, n, _ in got.values())
    benchmark = spark.read.parquet(f"{TABLES}/benchmark.parquet")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap.find_overlap(table, benchmark).collect()}
    assert got == plain_overlap(texts(table), [tuple(r) for r in benchmark.collect()])


def test_benchmark_passages_are_cut_out(spark):
    items = spark.createDataFrame([(1, "two three"), (2, "été")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one, Two  THREE; four é été."), (2, "two. four"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["rest"] for r in benchmark_overlap.find_overlap(docs, items, with_rest=True).collect()}
    assert got == {1: "one, ; four é .", 2: "two. four", 3: None}
    empty = benchmark_overlap.find_overlap(docs, items.limit(0)).collect()
    assert [r["contaminated"] for r in empty] == [False] * 3


def test_large_benchmarks_are_scanned_in_blocks(spark, docs, monkeypatch):
    own = [(k, " ".join(WORDS[k : k + 11])) for k in range(5)] + [(7, " ".join(WORDS * 4)), (8, "one two three"), (9, "no such words")]
    items = spark.createDataFrame(own, "item_id long, text string")
    monkeypatch.setattr(benchmark_overlap, "ITEM_BYTES", 250)
    monkeypatch.setattr(benchmark_overlap, "PIECE_WORDS", 20)
    held = items.selectExpr("cast(item_id as string) item", "text")
    blocks = list(benchmark_overlap.item_blocks(held, 10))
    assert 2 < len(blocks) < 9 and all(sum(len(text) for _, text in block) <= 250 for block in blocks)
    got = benchmark_overlap.find_overlap(docs.withColumn("items", F.lit("x")), items, keep=["doc_id", "id"])
    assert got.columns == ["doc_id", "id", "n_words", "n_hit", "items", "contaminated"]
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == plain_overlap(texts(docs), own)


def plain_lines(held):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    where = defaultdict(set)
    for doc, text in held.items():
        for line in text.split("\n"):
            if len(key(line)) >= 10:
                where[key(line)].add(doc)
    found = {}
    for doc, text in held.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(where[key(x)]) < 2 or min(where[key(x)]) == doc]
        found[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def test_repeated_lines(docs, table):
    for df in (docs, table):
        got = repeated_lines.drop_repeated_lines(df)
        assert got.columns == [*df.columns, "n_lines", "n_dropped"]
        assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()} == plain_lines(texts(df))
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0
    assert repeated_lines.drop_repeated_lines(docs.withColumn("n_lines", F.lit("x"))).columns == [*docs.columns, "n_lines", "n_dropped"]


def test_archives_hold_equal_payloads_once(spark, tmp_path):
    big, own = "Ä body\r\n\r\nWARC/1.1\r\n" * 80, "other " * 300
    pages = [(1, "http://a.example/x y", big), (2, None, big), (5, "http://b.example/", big), (3, "u", own), (4, "u", "small"), (6, "u", "small"), (7, "u", None), (8, "", "")]
    path = str(tmp_path / "archives")
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in web_archives.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        refers = 5 if page in (1, 2) else None
        r = got[page]
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if refers else "response", refers)
    assert (got[1]["url"], got[2]["url"]) == ("http://a.example/x%20y", None)


def test_pages_with_repeated_or_missing_ids(spark, tmp_path):
    big, other = "big " * 500, "other " * 500
    pages = [(None, "u", big), (None, "u", "small"), (1, "u", big), (1, "u", other), (2, "u", big), (1, "u", big)]
    path = str(tmp_path / "archives")
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in web_archives.read_archives(spark, path).collect()]
    expected = [(None, 2000, "response", None), (None, 5, "response", None), (1, 2000, "revisit", 2), (1, 3000, "response", None), (2, 2000, "response", None), (1, 2000, "revisit", 2)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_archives_of_large_pages_hold_fewer_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 50_000)
    pages = spark.range(0, 40, 1, 1).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 5000) as html")
    path = str(tmp_path / "archives")
    web_archives.write_archives(pages, path)
    sizes = [len(gzip.decompress(p.read_bytes())) for p in (tmp_path / "archives").glob("*.gz")]
    assert len(sizes) > 5 and max(sizes) < 100_000
    assert web_archives.read_archives(spark, path).count() == 40


def test_every_page_of_the_table_is_archived(spark):
    pages = {r[0]: (r[1] or "").encode() for r in spark.read.parquet(f"{TABLES}/pages.parquet").select("page_id", "html").collect()}
    holder = {html: max(p for p, own in pages.items() if own == html) for html in set(pages.values())}
    expected = {}
    for page, html in pages.items():
        refers = holder[html] if len(html) >= 1000 and holder[html] != page else None
        expected[page] = (len(html), hashlib.sha1(html).hexdigest(), "revisit" if refers is not None else "response", refers)
    got = queries.page_archives(spark, TABLES).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got} == expected


def test_languages_of_documents_not_learned_from(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, tables).join(known, "doc_id").filter("held_out and lang is not null")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.97


def test_mixtures_and_texts_without_letters(spark):
    # two invented languages with sounds of their own
    a, b = "talo mato kala sana " * 30, "brrix zwuv quopf xyzz " * 30
    model = languages.learn_languages(spark.createDataFrame([(a, "aa"), (b, "bb"), (None, "aa"), (b, None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, a), (2, b), (3, a + b), (4, None), (5, "123 !?"), (6, ""), (7, "xy"), (8, "z")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.identify_languages(docs, model).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 4, 5, 6)] == ["aa", "bb", "und", "und", "und"]
    words = languages.learn_languages(spark.createDataFrame([("talo ma kala " * 30, "aa"), ("brrix xy z " * 30, "bb")], "text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(docs, words).filter("doc_id > 6").collect()} == {7: "bb", 8: "bb"}
    assert got[1]["score"] == 1 and set(got[3]["mixture"]) == {"aa", "bb"} and 0.3 < got[3]["mixture"]["aa"] < 0.7
    nothing = languages.learn_languages(docs.limit(0).withColumn("lang", F.lit("aa")))
    assert {r["lang_pred"] for r in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    for n, copies in ((4000, 1500), (3, 0), (0, 0)):
        held = [(i, "copy" if i < copies else f"text {i}" * (i % 7)) for i in range(n)]
        rows = spark.createDataFrame(held, "doc_id long, text string").withColumn("size", F.octet_length("text").cast("long") + 1)
        rows = rows.withColumn("key", sharding.copies_together(F.col("text"), F.col("doc_id")))
        got = sharding.histogram_sort(rows, 4, part_rows=300).collect()
        assert sorted(r["doc_id"] for r in got) == list(range(n))
        slots = defaultdict(list)
        for r in got:
            slots[r["shard"]].append((r["slot"], r["key"]))
        for own in slots.values():
            assert [s for s, _ in sorted(own)] == list(range(len(own)))
            assert [k for _, k in sorted(own)] == sorted(k for _, k in own)
        if n > 100:
            sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
            assert max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_sharding_keeps_columns_named_like_its_own(spark):
    rows = spark.range(50).selectExpr("id", "id * 7919 % 50 as key", "id % 3 as size", "'mine' as part", "1.5 as before", "'w' as within", "'old' as shard")
    got = sharding.histogram_sort(rows, 2, part_rows=10)
    assert got.columns == ["id", "key", "size", "part", "before", "within", "shard", "slot"]
    assert {(r["part"], float(r["before"]), r["within"]) for r in got.collect()} == {("mine", 1.5, "w")} and {r["shard"] for r in got.collect()} == {0, 1}


def returned(query, spark, *columns):
    got = query(spark, TABLES).select("doc_id", *columns).collect()
    assert len(got) == len({r["doc_id"] for r in got})
    return {r["doc_id"]: tuple(r)[1:] for r in got}


def test_what_the_queries_return(spark, table):
    held = texts(table)
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    ids = {i: pieces.encode(t) for i, t in held.items()}
    assert returned(queries.document_token_counts, spark, "n_bytes", "n_tokens", "over_limit") == {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 4096) for i, t in held.items()}
    expected = {i: (len(x), sha(",".join(map(str, x))), sha(pieces.decode(x))) for i, x in ids.items()}
    assert returned(queries.sentence_piece_ids, spark, "n_tokens", "ids_sha256", "decoded_sha256") == expected

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: np.array(library.encode_ordinary(t), "<u4") for i, t in held.items()}
    assert returned(queries.encoded_documents, spark, "n_tokens", "ids_sha256", "decoded_sha256") == {i: (len(x), sha(x.tobytes()), sha(held[i])) for i, x in ids.items()}

    items = [tuple(r) for r in spark.read.parquet(f"{TABLES}/benchmark.parquet").select("item_id", "text").collect()]
    expected = {i: (words, hit, len(names), sha(",".join(names)), hit > 0) for i, (words, hit, names) in plain_overlap(held, items).items()}
    assert returned(queries.benchmark_leaks, spark, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert returned(queries.shared_lines, spark, "n_lines", "n_dropped", "kept_sha256") == {i: (n, gone, sha(kept)) for i, (n, gone, kept) in plain_lines(held).items()}

    crc = {i: zlib.crc32(t.encode()) for i, t in held.items()}
    got = returned(queries.document_shards, spark, "size", "text_crc32", "law", "grown_shard")
    assert got == {i: (len(t.encode()) + 1, crc[i], "bytes", None) for i, t in held.items()}
    got = returned(queries.document_languages, spark, "held_out")
    assert got == {i: (zlib.crc32(str(i).encode()) % 4 == 2,) for i in held}
