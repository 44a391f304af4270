"""Add columns that are computed from each row's text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_text_columns(docs: DataFrame, text_column: str, schema: str, compute: Callable[..., list[pa.Array]], keep: Sequence[str] | None = None, rows: int = 2000, beside: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the columns of ``schema``, which ``compute`` makes from the texts of ``rows`` rows at a time.

    ``keep`` names the columns to return beside the new ones, all by default.
    ``compute`` also gets the columns that ``beside`` names. New columns
    replace columns of the same name. Rows stay in their tasks.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    sent = kept + [c for c in (text_column, *beside) if c not in kept]
    at = [sent.index(c) for c in (text_column, *beside)]
    names = [*kept, *new.names]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), rows):
                part = batch.slice(k, rows)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *compute(*map(part.column, at))], names)

    return docs.select(*(docs[c] for c in sent)).mapInArrow(add, StructType([*(docs.schema[c] for c in kept), *new.fields]))
