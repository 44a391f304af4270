"""Header CSV export of the cleaned star, and the typed read back.

The export is a hand-off format, so it must round-trip exactly: outer white
space is kept (Spark's CSV writer trims by default), null is written as an
empty field and empty text as a quoted empty string, so the two stay
distinct. Reading binds columns by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field is null and a quoted one ("") is empty text.
    # Spark would also turn "" into null when it equals nullValue, so the
    # null token for reading is a control character that never occurs.
    "nullValue": "\u0001",
}


def export_csv_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``<out_dir>/<name>`` as header CSV, replacing earlier output.

    Returns ``table_name, record_count`` with the rows written, counted while
    writing rather than by a second pass.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        obs = Observation(f"export_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
        observed.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(f"{out_dir.rstrip('/')}/{name}")
        rows.append((name, int(obs.get["n"])))
    return spark.createDataFrame(rows, "table_name string, record_count bigint")


def _typed(c: Column, name: str, dtype: T.DataType) -> Column:
    """Cast CSV text to the declared type; bad values raise instead of becoming null."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        # Accept whole numbers written with a zero fraction (3.0); reject 3.5. Plain ones need no slow decimals.
        d = c.cast("decimal(38,10)")
        whole = F.when(
            d.isNull() | (d == F.floor(d)), d
        ).otherwise(F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "), c)))
        plain = c.try_cast(dtype)
        return F.when(plain.isNotNull(), plain).otherwise(whole.cast(dtype))
    return c.cast(dtype)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, table: str = "table", multi_line: bool = False
) -> DataFrame:
    """Read one exported CSV folder, binding columns by header name, with declared types.

    ``multi_line`` is needed when quoted text may hold line breaks (free-text
    dimensions); such files are read whole, one task per file, so it is off
    for the large fact, whose only text column is the worker id.
    """
    opts = dict(_READ_OPTIONS)
    if multi_line:
        opts["multiLine"] = "true"
    raw = spark.read.options(**opts).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: CSV header lacks column(s) {missing}")
    return raw.select(*[_typed(F.col(f.name), f.name, f.dataType).alias(f.name) for f in schema.fields])


def read_csv_tables(
    spark: SparkSession, in_dir: str, table_schemas: dict[str, T.StructType], multi_line: frozenset = frozenset()
) -> dict[str, DataFrame]:
    """Read several exported folders ``<in_dir>/<name>``; ``multi_line`` names the free-text tables."""
    return {
        name: read_csv_table(spark, f"{in_dir.rstrip('/')}/{name}", schema, name, name in multi_line)
        for name, schema in table_schemas.items()
    }
