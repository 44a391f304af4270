"""Data-quality profiles that return DataFrames instead of printed text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigstar.functions.numeric import exact_avg
from gigstar.functions.text import is_padded
from gigstar.operators.quantiles import (
    DEFAULT_ACCURACY,
    approx_quantiles_wide,
    exact_quantiles,
    stack_columns,
)


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``total_rows, distinct_keys, duplicate_rows`` for a key.

    Distinct keys count non-null values; all-null keys form one group whose
    extra rows are duplicates too. Partial aggregation before the shuffle
    keeps a hot key cheap.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(not_null).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column with any missing value: ``column_name, missing_count, missing_pct``.

    Missing is null, or NaN in a floating column; empty text is a value. The
    percentage is of all rows, rounded to 2 decimals with halves to even. One
    scan computes every column's count.
    """
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(_missing(df, c)).cast("long").alias(c) for c in columns],
    )
    long = counts.unpivot(["_total"], columns, "column_name", "missing_count")
    return long.filter(F.col("missing_count") > 0).select(
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.bround(F.col("missing_count") * 100.0 / F.col("_total"), 2).alias("missing_pct"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str], stage: str) -> DataFrame:
    """Distinct ``column_name, stage, value`` for text columns; null is a value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    return long.distinct().select("column_name", F.lit(stage).alias("stage"), "value")


def profile_whitespace(df: DataFrame, column: str, order_by: str, n: int = 3) -> DataFrame:
    """Count values with outer white space and show the first ``n`` in ``order_by`` order.

    Returns ``sample_rank, <order_by>, <column>, padded_count``. The sample is
    a distributed top-n (per-partition top-n, then a merge), never a sort of
    all rows.
    """
    padded = df.filter(is_padded(column)).select(order_by, column)
    total = padded.agg(F.count(F.lit(1)).cast("long").alias("padded_count")).withColumn("_one", F.lit(1))
    first_n = padded.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    ranked = first_n.withColumn(
        "sample_rank", F.row_number().over(Window.orderBy(F.col(order_by).asc_nulls_last())).cast("int")
    ).withColumn("_one", F.lit(1))
    return ranked.join(F.broadcast(total), "_one").select("sample_rank", order_by, column, "padded_count")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, largest first, ties by value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy(F.col("count").desc(), F.col(column).asc())
    )


def _moments(long: DataFrame) -> DataFrame:
    """count, exact mean, sample deviation, min and max per measure of a long table."""
    v = F.col("value")
    return long.groupBy("measure").agg(
        F.count(v).alias("count"),
        exact_avg(v).alias("mean"),
        F.when(F.count(v) > 1, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True,
             accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per column: count, mean, std, min, p25, p50, p75, max.

    Quartiles interpolate linearly at position q*(count-1); ``exact=False``
    uses approximate quartiles (rank error at most count/accuracy). A column
    without values has count 0 and nulls elsewhere.
    """
    long = stack_columns(df, columns).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    moments = _moments(long)
    probs = [0.25, 0.5, 0.75]
    if exact:
        q = exact_quantiles(long, "value", probs, ["measure"])
        quart = q.groupBy("measure").agg(
            *[F.max(F.when(F.col("quantile") == p, F.col("value"))).alias(name)
              for p, name in zip(probs, ["p25", "p50", "p75"])]
        )
    else:
        wide = approx_quantiles_wide(df, columns, probs, ["p25", "p50", "p75"], accuracy)
        quart = wide.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("measure"), *[F.col(f"{c}_{p}").alias(p) for p in ["p25", "p50", "p75"]])
                for c in columns
            ])).alias("_r")
        ).select("_r.*")
    measures = df.sparkSession.createDataFrame(list(enumerate(columns)), "_order int, measure string")
    return (
        measures.join(moments, "measure", "left").join(F.broadcast(quart), "measure", "left")
        .orderBy("_order")
        .select("measure", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_count`` for several tables in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
