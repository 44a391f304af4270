"""Joins with tables whose size is not known beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.session import stage


def sized_side(df: DataFrame) -> DataFrame:
    """The table written once and read back, so that Spark plans the join by its size in bytes.

    It is broadcast below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffled above it.
    """
    return stage(df, "join-side")


def rows_with_missing_key(fact: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Rows of ``fact`` whose non-null ``col`` has no match in ``dim[dim_col]``.

    For a dimension that grows with the data: the distinct keys of the fact
    are found first (a partial aggregation, so a hot key costs one row per
    map task), compared with the dimension, and only the missing keys are
    joined back to the fact rows.
    """
    keys = fact.select(col).filter(F.col(col).isNotNull()).distinct()
    missing = keys.join(dim.select(F.col(dim_col).alias(col)).distinct(), col, "left_anti")
    return fact.join(sized_side(missing), col, "left_semi")
