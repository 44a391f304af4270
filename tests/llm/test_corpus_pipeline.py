"""The stages of the corpus pipeline on made-up documents."""

import corpus_pipeline
from corpus_rows import WORDS


def test_each_stage_takes_effect(spark, tmp_path):
    clean = {k: " ".join(f"{w}{w[::-1]}{(k * 7 + j) % 10}" for j, w in enumerate(WORDS)) for k in range(1, 5)}
    passage = "the passage that every model is going to be asked about later"
    texts = {
        **clean,
        10: None,
        11: "12 34 !!",
        12: clean[1] + " " + " ".join(WORDS) + "\na line that two documents share",
        13: clean[2] + "\nA line that two documents SHARE ",
        14: "a line that two documents share",
        15: "before " + passage + " after",
    }
    rows = [(k, t, "en", "made-up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {1, 2, 3, 4, 12}  # 13 is a copy of 2 once the shared line is gone
    assert all(r["n_chars"] == len(r["text"]) and r["n_tokens"] == len(r["ids"]) // 4 > 0 for r in kept.values())


def test_columns_named_like_results_and_rows_without_ids_stay(spark, tmp_path):
    text = " ".join(WORDS)
    rows = [(1, text, "en", 5, 0.25, 7, "x", 9, None), (None, "another text of " + text[::-1], "en", 5, 0.25, 7, "x", 9, True), (2, text + "!", "en", 5, 0.25, 7, "x", 9, None), (3, text, "en", 5, 0.25, 7, "x", 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, score double, n_lines long, items string, n_words int, contaminated boolean")
    spark.createDataFrame([(1, "no such words here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, left in ((corpus_pipeline.known_language, {1, 2, 3, None}), (corpus_pipeline.own_lines, {1, 2, None}), (corpus_pipeline.one_of_each_group, {1, None}), (corpus_pipeline.without_benchmarks, {1, 2, 3, None})):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert {r["doc_id"] for r in got.collect()} == left
        assert {(r["score"], r["n_lines"], r["items"], r["n_words"]) for r in got.collect()} == {(0.25, 7, "x", 9)}


def test_texts_stay_if_no_document_has_a_language_label(spark):
    texts = {1: "some words", 2: "12 34 !!", 3: None, 4: "\u00e9"}
    docs = spark.createDataFrame([(k, t, None) for k, t in texts.items()], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}
