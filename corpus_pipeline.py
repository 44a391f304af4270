"""Prepare raw documents for training a language model.

Each stage takes the documents that its predecessor kept and returns those
that it keeps itself, with the same columns; the last one adds token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar.llm import benchmark_overlap, byte_pairs, languages, near_duplicates, repeated_lines
from gigstar.llm.storage import written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def aside(docs: DataFrame) -> dict[str, str]:
    """For each column but the text, a name that no operator gives to a column of its own."""
    return {name: f"own_{k}" for k, name in enumerate(docs.columns) if name != "text"}


def back(judged: DataFrame, names: dict[str, str], docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, in their order and under their names."""
    return judged.select(*(F.col(names.get(name, name)).alias(name) for name in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach; texts without letters go.

    If no document has a label, there is no language to judge by, and every text with letters stays.
    """
    model = languages.learn_languages(docs)
    if not model.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    names = aside(docs)
    judged = languages.identify_languages(docs.withColumnsRenamed(names), model)
    return back(judged.filter(F.col("lang_pred") != languages.UNDETERMINED), names, docs)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier document has; documents of which nothing is left go."""
    names = aside(docs)
    kept = repeated_lines.drop_repeated_lines(docs.withColumnsRenamed(names), id_column=names["doc_id"]).filter("n_dropped < n_lines")
    return back(kept, names, docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Documents without an id can't be told apart and all stay, as do all rows of an id of which one row is a first document.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    copies = groups.groupBy("doc_id").agg(F.max("component_id").alias("group")).filter("group < doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    names = aside(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    judged = benchmark_overlap.find_overlap(docs.withColumnsRenamed(names), benchmark)
    return back(judged.filter("not contaminated"), names, docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text; earlier columns named like a new one are replaced."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Stage]] = [
    ("known_language", known_language),
    ("own_lines", own_lines),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return docs
