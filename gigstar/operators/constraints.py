"""Warehouse constraints as queries that return their violations.

Parquet tables do not enforce keys or CHECK rules, so every constraint of the
star is a query: foreign keys, uniqueness, required columns and value rules.
``constraint_report`` sums them into a gate evaluated before any write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigstar.operators.joins import rows_with_missing_key
from gigstar.schemas import TableSpec


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_text(c: Column) -> Column:
    """Key value rendered as text (integers in decimal, dates as yyyy-MM-dd)."""
    return F.coalesce(c.cast("string"), F.lit(""))


def foreign_key_violations(
    fact: DataFrame,
    row_key: str,
    references: dict[str, tuple[DataFrame, str, bool]],
) -> DataFrame:
    """Rows whose non-null key has no match in its dimension.

    ``references`` maps a fact column to ``(dimension, dimension column,
    fixed_size)``. All fixed-size lookup tables are checked in one pass over
    the fact: each is broadcast with a match marker and the missing keys of a
    row are exploded. A dimension that grows with the data is checked by its
    distinct keys first (see ``rows_with_missing_key``). Returns
    ``<row_key>, key_column, key_value``. Null keys are not violations here.
    """
    parts = []
    small = {c: ref for c, ref in references.items() if ref[2]}
    if small:
        marked = fact.select(row_key, *small)
        for col, (dim, dim_col, _) in small.items():
            keys = dim.select(F.col(dim_col).alias(f"_fk_{col}")).distinct().withColumn(f"_hit_{col}", F.lit(True))
            marked = marked.join(F.broadcast(keys), F.col(col) == F.col(f"_fk_{col}"), "left")
        missing = F.array_compact(F.array(*[
            F.when(F.col(col).isNotNull() & F.col(f"_hit_{col}").isNull(),
                   F.struct(F.lit(col).alias("key_column"), key_text(F.col(col)).alias("key_value")))
            for col in small
        ]))
        parts.append(marked.select(row_key, F.explode(missing).alias("_v")).select(row_key, "_v.key_column", "_v.key_value"))
    for col, (dim, dim_col, _) in references.items():
        if col in small:
            continue
        bad = rows_with_missing_key(fact, col, dim, dim_col)
        parts.append(bad.select(
            F.col(row_key), F.lit(col).alias("key_column"), key_text(F.col(col)).alias("key_value")
        ))
    return _union_all(parts)


def unique_violations(tables: dict[str, tuple[DataFrame, Sequence[Sequence[str]]]]) -> DataFrame:
    """Key values occurring more than once: ``table_name, key_columns, key_value, occurrences``.

    Comparison is exact and case-sensitive; rows with a null key part are
    left to the not-null check. Counting is a partial-then-final aggregation,
    so a repeated hot key costs one row per map task in the shuffle.
    """
    parts = []
    for table, (df, key_sets) in tables.items():
        for keys in key_sets:
            keys = list(keys)
            present = F.lit(True)
            for k in keys:
                present = present & F.col(k).isNotNull()
            grouped = df.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            parts.append(grouped.filter(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.concat_ws("|", *[key_text(F.col(k)) for k in keys]).alias("key_value"),
                "occurrences",
            ))
    return _union_all(parts)


def not_null_violations(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Required columns holding nulls: ``table_name, column_name, null_count``."""
    parts = []
    for table, (df, required) in tables.items():
        required = list(required)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in required])
        long = counts.unpivot([], required, "column_name", "null_count")
        parts.append(long.filter(F.col("null_count") > 0).select(
            F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long").alias("null_count")
        ))
    return _union_all(parts)


def check_violations(tables: dict[str, tuple[DataFrame, TableSpec, str]]) -> DataFrame:
    """One row per (row, broken rule): ``table_name, row_key, rule``.

    Each table is scanned once; every rule of its spec is evaluated on the row
    and the names of the broken ones are exploded. A null value passes.
    """
    parts = []
    for table, (df, spec, row_key) in tables.items():
        if not spec.rules:
            continue
        broken = F.array_compact(F.array(*[
            F.when(~r.holds(), F.lit(r.column)) for r in spec.rules
        ]))
        parts.append(df.select(
            F.lit(table).alias("table_name"),
            key_text(F.col(row_key)).alias("row_key"),
            F.explode(broken).alias("rule"),
        ))
    return _union_all(parts)


def constraint_report(
    fk: DataFrame, unique: DataFrame, not_null: DataFrame, checks: DataFrame
) -> DataFrame:
    """``constraint, violations, status`` for the four constraint kinds.

    status is SUCCESS on every row when all four counts are 0, else FAILED.
    """
    counts = (
        fk.agg(F.count(F.lit(1)).alias("v")).select(F.lit("foreign_key").alias("constraint"), "v")
        .unionByName(unique.agg(F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias("v"))
                     .select(F.lit("unique").alias("constraint"), "v"))
        .unionByName(not_null.agg(F.coalesce(F.sum("null_count"), F.lit(0)).alias("v"))
                     .select(F.lit("not_null").alias("constraint"), "v"))
        .unionByName(checks.agg(F.count(F.lit(1)).alias("v")).select(F.lit("check").alias("constraint"), "v"))
    )
    total = counts.agg(F.sum("v").alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            "constraint",
            F.col("v").cast("long").alias("violations"),
            F.when(F.col("_total") == 0, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        )
    )


class ConstraintViolation(RuntimeError):
    """A constraint report found violations; nothing may be written."""


def require_valid(report: DataFrame) -> None:
    """Raise ``ConstraintViolation`` unless every row of a constraint report is SUCCESS.

    The report has four rows, so collecting it is cheap; call this before
    any write that must not let invalid rows in.
    """
    rows = report.collect()
    bad = [f"{r['constraint']}={r['violations']}" for r in rows if r["status"] != "SUCCESS" and r["violations"]]
    if not rows or any(r["status"] != "SUCCESS" for r in rows):
        raise ConstraintViolation("constraint violations: " + ", ".join(bad))
