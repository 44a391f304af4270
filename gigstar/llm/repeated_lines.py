"""Remove lines that many documents share, but for the first document that has them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gigstar.llm.names import free_names
from gigstar.llm.storage import written
from gigstar.llm.text_arrays import LOWER

BLANKS = b" \t\n\x0b\x0c\r"
_LOWER = LOWER.tobytes()


def line_keys(text: str | None, min_length: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text as bytes, and a 128-bit hash of each, stripped and lower-cased; None if it is short."""
    lines = (text or "").encode().split(b"\n")
    keys: list[bytes | None] = []
    for line in lines:
        key = line.strip(BLANKS).translate(_LOWER)
        long = len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length)
        keys.append(xxhash.xxh3_128_digest(key) if long else None)
    return lines, keys


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with shared lines removed, plus ``n_lines`` (before) and ``n_dropped``.

    A line is compared by its text without outer white space, ASCII letters
    lower-cased. Lines of at least ``min_length`` characters that occur in at
    least ``min_documents`` documents stay only in the document with the
    smallest id. All other lines keep their order.

    Null and empty texts are one empty line and become empty. Rows with equal
    ids are one document. Rows without an id are returned unchanged. Earlier
    columns named like a new one are replaced.

    Line hashes are combined before they are shuffled, so a line that a third
    of all documents share costs one row per task there. The shared lines are
    written before the documents look them up: Spark then knows their size,
    sends them to every task if they are few, and can otherwise split the
    lookups of a frequent line.
    """
    docs = docs.drop("n_lines", "n_dropped")
    counted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    kind = docs.schema[id_column].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {key for key in line_keys(text.as_py(), min_length)[1] if key}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(keys, pa.binary())], ["id", "line"])

    lines = counted.mapInArrow(hashes, f"id {kind}, line binary")
    shared = lines.groupBy("line").agg(F.count_distinct("id").alias("n"), F.min("id").alias("first")).filter(F.col("n") >= min_documents)
    shared = written(shared.select("line", "first"), "shared-lines")
    dropped = lines.join(shared, "line").filter(F.col("id") != F.col("first")).groupBy("id").agg(F.collect_set("line").alias("lines"))

    own_id, own_lines = free_names(docs.columns, "dropped_id", "dropped_lines")
    joined = docs.join(dropped.select(F.col("id").alias(own_id), F.col("lines").alias(own_lines)), F.col(id_column) == F.col(own_id), "left").drop(own_id)
    text_at, lines_at, id_at = docs.columns.index(text_column), len(docs.columns), docs.columns.index(id_column)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for doc, text, drop in zip(batch.column(id_at), batch.column(text_at), batch.column(lines_at)):
                text = text.as_py()
                drop = set(drop.as_py() or ())
                if drop:
                    all_lines, keys = line_keys(text, min_length)
                    kept = [line for line, key in zip(all_lines, keys) if key not in drop]
                    before.append(len(all_lines))
                    gone.append(len(all_lines) - len(kept))
                    texts.append(b"\n".join(kept).decode())
                else:
                    before.append((text or "").count("\n") + 1)
                    gone.append(0)
                    texts.append(text if text is not None or not doc.is_valid else "")
            columns = list(batch.columns[:lines_at])
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], names)

    names = [*docs.columns, "n_lines", "n_dropped"]
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return joined.mapInArrow(rebuild, schema)
