"""The corpus jobs: each reads tables from a folder, applies one operator with production parameters and returns a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar.llm import benchmark_overlap, byte_pairs, languages, near_duplicates, repeated_lines, repeated_passages, search, sentence_pieces, sharding, token_alignment, token_counts, web_archives
from gigstar.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and token budgets."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, then list the archives' records."""
    path = work_dir(spark, "archives")
    web_archives.write_archives(_table(spark, tables_dir, "pages"), path)
    return web_archives.read_archives(spark, path).drop("url")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = benchmark_overlap.find_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier document has them, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the quarter marked ``held_out``."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """A shard and slot for every document, so that shards have near equal bytes and copies stand side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        sharding.copies_together(text, F.col("doc_id")).alias("key"),
    )
    return sharding.histogram_sort(rows, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), ranks, keep=["doc_id"])
    return byte_pairs.decode_ids(encoded, ranks).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has."""
    kept = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches in all documents for every document whose id is divisible by 100."""
    docs = _table(spark, tables_dir, "documents")
    return search.search(search.build_index(docs), docs.filter("doc_id % 100 = 0"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in every document, and how usual their links are in the corpus."""
    aligned = token_alignment.align_tokens(
        _table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_overlaps")


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence-piece ids of every document and what they decode to, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(_table(spark, tables_dir, "documents"), model, keep=["doc_id"])
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return sentence_pieces.decode_ids(encoded, model).select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
