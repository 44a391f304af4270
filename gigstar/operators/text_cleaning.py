"""Text cleaning of job records: known alias spellings and outer white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.functions.text import strip_ws


def case_alias_map(names: DataFrame, name_col: str) -> DataFrame:
    """Alias table ``alias, canonical`` built from a lookup table's spellings.

    Each stored name is reached from its all-lower-case and all-upper-case
    spelling. The table is as small as the lookup table it comes from.
    """
    n = F.col(name_col)
    return (
        names.select(F.lower(n).alias("alias"), n.alias("canonical"))
        .unionByName(names.select(F.upper(n).alias("alias"), n.alias("canonical")))
        .filter(F.col("alias") != F.col("canonical"))
        .dropDuplicates(["alias"])
    )


def standardize_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace whole values of ``column`` that equal an alias exactly.

    Matching is case- and white-space-sensitive; anything else, null
    included, passes through. The alias table is a lookup-table derivative
    of fixed size, so it is broadcast and the job rows are not shuffled.
    """
    a = F.broadcast(aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canon")))
    return (
        df.join(a, F.col(column) == F.col("_alias"), "left")
        .withColumn(column, F.coalesce(F.col("_canon"), F.col(column)))
        .drop("_alias", "_canon")
    )


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing white space (29 characters) from ``columns``."""
    return df.withColumns({c: strip_ws(c) for c in columns})
