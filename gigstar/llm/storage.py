"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gigstar.session import work_dir


def written(df: DataFrame, label: str, block_mb: int = 128) -> DataFrame:
    """Write a table once to a new shared folder and read it back.

    Later steps read it instead of repeating the work, also after executors are
    lost. A task holds up to ``block_mb`` in memory while it writes.
    """
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").option("parquet.block.size", block_mb << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
