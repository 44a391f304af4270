"""Keep the first record of each key by an explicit arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by``.

    Storage order never decides: the order must be explicit, because a
    distributed scan has no stable row order. ``row_number() == 1`` lets Spark
    apply a per-partition group limit before the shuffle, so even a key that
    holds a large share of all rows sends one row per map task, not all.
    Ties on ``order_by`` must be rows that are equal in every column.
    """
    if not order_by:
        raise ValueError("keep_first needs an explicit order")
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
