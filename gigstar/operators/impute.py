"""Fill missing measure values with the column median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.operators.quantiles import (
    DEFAULT_ACCURACY,
    approx_quantiles_wide,
    exact_quantiles_wide,
    fill_from_row,
)


def column_medians(df: DataFrame, columns: Sequence[str], exact: bool = True,
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row with ``<col>_median`` per column (null for a column without values).

    Exact medians are the middle value, or the mean of the two middle values,
    found without gathering a column into one task; the approximate variant
    is a single pass with rank error at most n/accuracy.
    """
    if exact:
        return exact_quantiles_wide(df, columns, [0.5], ["median"])
    return approx_quantiles_wide(df, columns, [0.5], ["median"], accuracy)


def impute_median(df: DataFrame, columns: Sequence[str], exact: bool = True,
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Replace null (and NaN) in ``columns`` by the column's median over ``df``.

    Known values never change; a column with no value at all stays null.
    """
    clean = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})
    medians = column_medians(clean, columns, exact, accuracy)
    return fill_from_row(clean, medians, columns, "_median")
