"""Case-blind dimension key lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.functions.text import case_key


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    key: str,
    out: str | None = None,
) -> DataFrame:
    """Attach ``dim[key]`` to each row of ``df`` by case-blind text match.

    ``on`` pairs a column of ``df`` with a label column of ``dim``. The row
    text is compared with outer white space removed and case ignored; the
    dimension labels are compared as stored, ignoring case. Rows never drop
    or repeat: a miss (null, unknown or differing text) gives a null key, and
    labels that collide once case is ignored are treated as ambiguous (null)
    instead of multiplying rows. Lookup tables are small and of fixed size, so
    the collapsed table is broadcast and the job rows stay where they are.
    """
    out = out or key
    tags = [f"_lk{i}" for i in range(len(on))]
    labels = (
        dim.select(*[F.lower(F.col(d)).alias(t) for (_, d), t in zip(on, tags)], F.col(key).alias("_lk_id"))
        .groupBy(*tags)
        .agg(F.when(F.min("_lk_id") == F.max("_lk_id"), F.min("_lk_id")).alias("_lk_id"))
    )
    cond = None
    for (c, _), t in zip(on, tags):
        part = case_key(F.col(c)) == F.col(t)
        cond = part if cond is None else cond & part
    return (
        df.join(F.broadcast(labels), cond, "left")
        .drop(*tags)
        .withColumnRenamed("_lk_id", out)
    )
