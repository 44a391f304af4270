"""Read the raw input tables with their declared schemas, binding columns by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigstar import schemas
from gigstar.functions.numeric import nan_to_null


def conform_to_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Extra columns are dropped; a missing declared column is an error. NaN in a
    DOUBLE column becomes null; text is left exactly as stored.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: missing declared column(s) {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Read one Parquet table with a declared schema (see ``conform_to_schema``)."""
    return conform_to_schema(spark.read.parquet(path), schema, table)


@dataclass(frozen=True)
class RawTables:
    """The six raw inputs: job records, worker profiles and four lookup tables."""

    jobs: DataFrame
    workers: DataFrame
    platforms: DataFrame
    regions: DataFrame
    projects: DataFrame
    calendar: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Read ``<dir>/<name>.parquet`` for each raw input with its declared schema."""

    def rd(name: str) -> DataFrame:
        return read_table(spark, table_path(tables_dir, name), schemas.RAW_TABLES[name], name)

    return RawTables(
        jobs=rd("job_transactions"),
        workers=rd("workers"),
        platforms=rd("platforms"),
        regions=rd("market_regions"),
        projects=rd("projects"),
        calendar=rd("calendar_days"),
    )
