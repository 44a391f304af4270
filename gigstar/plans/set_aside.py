"""Split a star into rows that satisfy every warehouse rule and rows set aside with the reason.

A scheduled load should not stop because a few rows are bad. The rows that
break a rule leave the star here, so that what remains passes the load gate;
``set_aside`` tells which rows they were and what was wrong with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.operators.constraints import key_text
from gigstar.plans.reports import Star
from gigstar.schemas import TableSpec
from gigstar.session import stage


@dataclass(frozen=True)
class SplitStar:
    """The valid star, and ``table_name, row_key, rules`` for every row left out of it."""

    star: Star
    set_aside: DataFrame


def _broken_rules(spec: TableSpec) -> Column:
    """Names of the required columns that are null and of the value rules that do not hold."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in spec.required]
    broken = [F.when(~r.holds(), F.lit(f"{r.column} out of range")) for r in spec.rules]
    return F.array_compact(F.array(*missing, *broken))


def _mark_repeats(marked: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark, per key, all valid rows but the first by the table's columns in order, nulls last."""
    order = [F.col(c).asc_nulls_last() for c in spec.columns]
    for keys in (spec.primary_key, *spec.unique_keys):
        valid = F.size("_rules") == 0
        rank = F.row_number().over(Window.partitionBy(valid, *keys).orderBy(*order))
        marked = marked.withColumn("_rules", F.when(valid & (rank > 1), F.array(F.lit(f"repeated {','.join(keys)}")))
                                   .otherwise(F.col("_rules")))
    return marked


def _mark_missing_keys(marked: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Mark fact rows with a non-null key that its dimension lacks.

    The distinct keys of the fact are compared first, so a key that holds a
    large share of the rows is one row there; the few missing ones are written
    and joined back, by broadcast when Spark finds them small enough.
    """
    for column, table in schemas.FACT_SPEC.foreign_keys.items():
        key = schemas.SPEC_BY_TABLE[table].primary_key[0]
        used = marked.select(column).filter(F.col(column).isNotNull()).distinct()
        lost = stage(used.join(dims[table].select(F.col(key).alias(column)), column, "left_anti"), "missing-keys")
        marked = marked.join(lost.withColumn("_lost", F.lit(True)), column, "left").withColumn(
            "_rules", F.when(F.col("_lost"), F.array_append("_rules", F.lit(f"{column} not in {table}")))
            .otherwise(F.col("_rules"))).drop("_lost")
    return marked


def split_star(star: Star) -> SplitStar:
    """Take the rows that break a rule out of the star, dimensions first.

    Order matters: dimension rows with nulls or bad values go first, then
    repeats of a key, then fact rows with bad values or with a key that the
    remaining dimensions lack. Each table is written once with its marks.
    """
    kept, aside = {}, []
    for spec in schemas.STAR_SPECS:
        marked = star.tables()[spec.name].withColumn("_rules", _broken_rules(spec))
        if spec.name == schemas.FACT_SPEC.name:
            marked = _mark_missing_keys(marked, kept)
        else:
            marked = _mark_repeats(marked, spec)
        marked = stage(marked, "checked-" + spec.name.replace("_", "-"))
        kept[spec.name] = marked.filter(F.size("_rules") == 0).select(*spec.columns)
        aside.append(marked.filter(F.size("_rules") > 0).select(
            F.lit(spec.name).alias("table_name"), key_text(F.col(spec.primary_key[0])).alias("row_key"),
            F.array_join("_rules", "; ").alias("rules")))
    everything = aside[0]
    for part in aside[1:]:
        everything = everything.unionByName(part)
    valid = Star(fact=kept["fact_job_earnings"], workers=kept["dim_worker"], platforms=kept["dim_platform"],
                 regions=kept["dim_region"], projects=kept["dim_project"], calendar=kept["dim_date"])
    return SplitStar(valid, everything)
