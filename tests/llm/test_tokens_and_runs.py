"""Sentence pieces, token alignment and periodic runs against the library or plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from corpus_rows import ODD_TEXTS, rows

from gigstar.llm import periodic_runs, queries, sentence_pieces, token_alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
PIECES, BYTES = f"{TOKENIZERS}/piece_bpe_32k.model", f"{TOKENIZERS}/byte_bpe_50k.json"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def model():
    with open(PIECES, "rb") as file:
        return sentence_pieces.PieceModel(file.read())


def made_up_texts():
    """Random texts that bring out rare merges, byte fallback and long words."""
    random.seed(3)
    texts = ["".join(random.choice("ab ▁xé漢=1\n") for _ in range(random.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(random.choice("etaoins rhldcu") for _ in range(random.randint(0, 300))) for _ in range(1000)]
    texts += ["".join(chr(random.choice([random.randint(0, 0xD7FF), random.randint(0xE000, 0x10FFFF)])) for _ in range(20)) for _ in range(300)]
    return texts + [" " * 3000, "a" * 3000, "".join(random.choice("etaoinsrhldABC0123") for _ in range(5000))]


@pytest.mark.parametrize("long_word", [sentence_pieces.LONG_WORD, 4])
def test_ids_equal_the_library(library, model, monkeypatch, long_word):
    monkeypatch.setattr(sentence_pieces, "LONG_WORD", long_word)
    texts = made_up_texts() + ODD_TEXTS
    ids = sentence_pieces.encode_batch(model, pa.array([None, *texts]).slice(1))
    expected = library.encode([t or "" for t in texts])
    assert ids.to_pylist() == expected
    assert sentence_pieces.decode_batch(model, ids) == library.decode(expected)


def test_bytes_that_form_no_character(library, model):
    ids = [[0xE6 + 3, 0xBC + 3, 300, 0xFF + 3], [0xC3 + 3, 0xA9 + 3], [1, 400, 2], []]
    assert sentence_pieces.decode_batch(model, pa.array(ids, pa.list_(pa.int32()))) == [library.decode(x) for x in ids]


def test_piece_ids_of_tables(spark, library):
    docs = {r[0]: r[1] or "" for r in spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in queries.sentence_piece_ids(spark, TABLES).collect()}
    assert got == {i: (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for i, ids in zip(docs, library.encode(list(docs.values())))}
    odd = spark.createDataFrame([(i, t, 1.5) for i, t in rows()], "doc_id long, text string, ids double")
    assert sentence_pieces.encode_texts(odd.limit(0), PIECES).count() == 0
    assert sentence_pieces.encode_texts(odd, PIECES).columns == ["doc_id", "text", "n_tokens", "ids"]


def plain_alignment(texts, library):
    """Per text the two token lists, groups and links, by comparing all ends; then how usual the links are."""
    other = tokenizers.Tokenizer.from_file(BYTES)
    other.encode_special_tokens = True
    chars = token_alignment.byte_level_characters()
    found = []
    for text in texts:
        a = [(i, bytes(chars[c] for c in other.id_to_token(i))) for i in other.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in library.encode(text or ""):
            piece = library.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        ends_a, ends_b = (np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b))
        shared = [e for e in ends_a if e in ends_b]
        groups, links = [], []
        for low, high in zip([0, *shared], shared):
            own = [[i for (i, _), e in zip(side, ends) if low < e <= high] for side, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
        overlaps = sum(max(x - len(s), y - len(t)) < min(x, y) for (_, s), x in zip(a, ends_a) for (_, t), y in zip(b, ends_b))
        found.append((len(a), len(b), groups, links, overlaps))
    count = Counter(x for f in found for x in f[3])
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, len(g), len(x), sum(count[y] == best[y[1]] for y in x), sum(count[y] for y in x), ";".join(g), o) for a, b, g, x, o in found]


def test_alignment_of_odd_texts(spark, library):
    held = [(i, (t or "")[:400] if t is not None else None) for i, t in rows()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in held], "doc_id long, text string, links string")
    got = token_alignment.align_tokens(docs, BYTES, PIECES)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "n_overlaps"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in got.collect()} == dict(zip([i for i, _ in held], plain_alignment([t for _, t in held], library)))
    assert token_alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_aligned_tokens_of_the_table(spark, library, tmp_path):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").filter("length(text) < 3000").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    held = docs.collect()
    expected = plain_alignment([r.text for r in held], library)
    digest = [(*e[:6], sha(e[6]) if e[0] else "", e[7]) for e in expected]
    assert {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()} == dict(zip([r.doc_id for r in held], digest))


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        since = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length, run = i - since + q, words[since : i + q]
                if length >= max(24, 3 * q) and not any(run[:-d] == run[d:] for d in range(1, q)):
                    found.append((since, length, q))
                since = i + 1
    return sorted(found)


def test_runs_equal_a_plain_search(spark):
    random.seed(5)
    texts = [None, "", " \n", "a " * 5000, "é b " * 30, "a b\tc\r\n" * 8 + "a"]
    for _ in range(300):
        words = []
        for _ in range(random.randint(0, 5)):
            part = [random.choice("abcdefghi"[: random.choice([1, 2, 3, 9])]) for _ in range(random.randint(1, 30))]
            words += (part[:2] * random.randint(0, 14) + part) * random.randint(1, 6)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(texts) and sum(len(r.runs) for r in got) > 300
    for r in got:
        words = [w for w in (r.text or "").replace("\t", " ").replace("\r\n", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert ([tuple(x) for x in r.runs], r.n_words) == (runs, len(words))
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
