"""Versions of records that are sent again with changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_versions(df: DataFrame, key: str, order_by: str, seen_at: str) -> DataFrame:
    """Every version of each record with the period in which it was the latest one.

    In ``order_by`` order, a record opens a version if it is the first of its
    ``key`` or if any other column than ``order_by`` and ``seen_at`` differs
    from the record just before it; null equals null, text is compared as
    stored. Exact copies therefore open none, and values that return after a
    change open a new one. Returns the record's columns with ``version`` from
    1, ``valid_from``, ``valid_to`` (null for the latest) and ``is_current``.
    One shuffle by key serves all windows.
    """
    values = [c for c in df.columns if c not in (order_by, seen_at)]
    in_order = Window.partitionBy(key).orderBy(order_by)
    state = F.struct(*values)
    opened = df.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_order))).filter(~F.col("_same"))
    return opened.select(
        key,
        F.row_number().over(in_order).cast("long").alias("version"),
        *[c for c in values if c != key],
        F.col(seen_at).alias("valid_from"),
        F.lead(seen_at).over(in_order).alias("valid_to"),
        F.when(F.lead(order_by).over(in_order).isNull(), 1).otherwise(0).alias("is_current"),
    )
