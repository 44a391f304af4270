"""Exact quantiles that never gather a whole group into one task.

Spark's built-in exact ``percentile``/``median`` keeps every distinct value of
a group in one aggregation buffer; for a global median over billions of rows
that is one task holding the whole column. This module counts instead. The
rows are read once, to count and write each group's distinct values. Three
passes over these counts close in on the values at the wanted ranks
floor(q*(n-1)) and ceil(q*(n-1)):

1. rows per magnitude (1024 steps between a number and its double),
2. rows per slice (2^20 equal ones) of each magnitude that holds a wanted rank,
3. rows per distinct value of each slice that holds a wanted rank.

Only the counts of a pass are ever ordered in a window. Their number is bounded by the
DOUBLE type and not by the data: about 4 million magnitudes, 1 million slices
and 8 million values that a slice can hold. Each pass finds its ranks for
certain, whatever the distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigstar.operators.joins import sized_side
from gigstar.session import stage

DEFAULT_ACCURACY = 10_000  # of approximate quantiles

_STEPS = 1024
_SLICES = 1 << 20


def _magnitude(v: Column) -> Column:
    """A whole number that never decreases as ``v`` grows; 0 only for zero."""
    return F.coalesce(F.signum(v) * F.floor((F.log2(F.abs(v)) + 1075) * _STEPS), F.lit(0.0))


def _holding_ranks(counts: DataFrame, part: Sequence[str], order: str) -> DataFrame:
    """The rows of ``counts`` in which ranks of ``_ranks`` fall, with those ranks counted from the row's start."""
    upto = F.sum("_c").over(Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    inside = F.filter("_ranks", lambda r: (r["rank"] >= F.col("_before")) & (r["rank"] < F.col("_before") + F.col("_c")))
    moved = F.transform(inside, lambda r: r.withField("rank", r["rank"] - F.col("_before")))
    return counts.withColumn("_before", upto - F.col("_c")).withColumn("_ranks", moved).filter(F.size("_ranks") > 0)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    broadcast_targets: bool = True,
    weight_col: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value_col`` with linear interpolation (position q*(n-1)).

    Returns ``group_cols..., quantile, value`` with one row per group that has
    at least one non-null, non-NaN value and per requested quantile. Null
    group values form their own group. What a pass found (at most two rows per
    group and quantile) is joined to the values by broadcast, so the values are
    never shuffled by group (a group may hold a large share of all rows).
    With ``broadcast_targets`` False, for groups not known to be few, that
    table is written first and Spark broadcasts it only if its size allows.
    With ``weight_col``, each row stands for that many equal rows; ``df`` is
    then read by every pass, so it should be a written table.
    """
    probs = [float(q) for q in probs]
    if not probs or any(q < 0.0 or q > 1.0 for q in probs):
        raise ValueError("quantiles must lie in [0, 1]")
    groups = list(group_cols)
    keys = groups or ["_all"]
    weight = F.col(weight_col) if weight_col else F.lit(1)
    base = df.select(*[F.col(c) for c in groups], F.col(value_col).cast("double").alias("_v"), weight.cast("long").alias("_w"))
    if not groups:
        base = base.withColumn("_all", F.lit(0))
    base = base.filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if not weight_col:
        base = stage(base.groupBy(*keys, "_v").agg(F.sum("_w").alias("_w")), "value-counts")
    base = base.withColumn("_m", _magnitude(F.col("_v")))

    def values_in(found: DataFrame) -> DataFrame:
        found = found.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_m").alias("_t_m"), "_ranks", "_lo", "_hi")
        found = F.broadcast(found) if broadcast_targets else sized_side(found)
        same = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
        inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
        return base.join(found, [*same, F.col("_m") == F.col("_t_m"), inside])

    sizes = [F.sum("_w").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]
    magnitudes = base.groupBy(*keys, "_m").agg(*sizes).withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    ranks = []
    for q in probs:
        at = F.lit(q) * (F.col("_n") - 1)
        for upper, rank in ((False, F.floor(at)), (True, F.ceil(at))):
            ranks.append(F.struct(F.lit(q).alias("q"), (at - F.floor(at)).alias("part"), F.lit(upper).alias("upper"), rank.alias("rank")))
    found = _holding_ranks(magnitudes.withColumn("_ranks", F.array(*ranks)), keys, "_m")

    width = F.col("_hi") - F.col("_lo")
    piece = F.when(width > 0, F.floor((F.col("_v") - F.col("_lo")) / width * _SLICES)).otherwise(0)
    slices = values_in(found).groupBy(*keys, "_m", "_ranks", piece.alias("_slice")).agg(*sizes)
    found = _holding_ranks(slices, [*keys, "_m"], "_slice")

    values = values_in(found).groupBy(*keys, "_lo", "_ranks", "_v").agg(F.sum("_w").alias("_c"))
    found = _holding_ranks(values, [*keys, "_lo"], "_v").select(*keys, "_v", F.inline("_ranks"))
    ends = found.groupBy(*keys, "q", "part").agg(
        F.max(F.when(~F.col("upper"), F.col("_v"))).alias("_v0"), F.max(F.when(F.col("upper"), F.col("_v"))).alias("_v1")
    )
    value = F.when(F.col("_v0") == F.col("_v1"), F.col("_v0")).otherwise(F.col("_v0") + F.col("part") * (F.col("_v1") - F.col("_v0")))
    out = ends.select(*keys, F.col("q").alias("quantile"), value.alias("value"))
    return out if groups else out.drop("_all")


def exact_quantiles_wide(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row holding exact quantiles of several numeric columns.

    Output column ``<col>_<name>`` per column and quantile (names default to
    ``p<percent>``); a column without values gives nulls. The columns are
    stacked into one long column first, so all of them share the passes.
    """
    names = list(names) if names else [f"p{int(round(q * 100))}" for q in probs]
    long = stack_columns(df, columns)
    q = exact_quantiles(long, "value", probs, ["measure"])
    aggs = [
        F.max(F.when((F.col("measure") == c) & (F.col("quantile") == float(p)), F.col("value"))).alias(f"{c}_{n}")
        for c in columns
        for p, n in zip(probs, names)
    ]
    return q.agg(*aggs)


def stack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``measure, value`` of several numeric columns (value as DOUBLE)."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "measure", "value"
    )


def approx_quantiles_wide(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row of approximate quantiles per column in a single pass.

    Rank error is at most n/accuracy; the default keeps it within 0.01% of n.
    """
    names = list(names) if names else [f"p{int(round(q * 100))}" for q in probs]
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        arr = F.percentile_approx(F.when(~F.isnan(v), v), [float(p) for p in probs], accuracy)
        aggs.append(arr.alias(f"_{c}"))
    one = df.agg(*aggs)
    return one.select(*[F.col(f"_{c}")[i].alias(f"{c}_{n}") for c in columns for i, n in enumerate(names)])


def fill_from_row(df: DataFrame, fill_row: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    """Replace nulls in ``columns`` by the values of a one-row table (``<col><suffix>``).

    The one-row table is broadcast on a constant key, so the large side is
    never shuffled.
    """
    keyed = fill_row.withColumn("_one", F.lit(1))
    out = df.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one", "left")
    replaced: dict[str, Column] = {c: F.coalesce(F.col(c), F.col(f"{c}{suffix}")) for c in columns}
    return out.withColumns(replaced).drop("_one", *[f"{c}{suffix}" for c in columns])
