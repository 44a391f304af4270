"""Raw file inputs: delimited text with missing-value tokens, JSON record arrays, and file order.

Job feeds often arrive as CSV exports or JSON arrays rather than Parquet.
These readers give them the same declared schemas as the Parquet tables.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigstar import schemas
from gigstar.sources.csv_tables import _typed
from gigstar.sources.tables import RawTables, conform_to_schema

# Text that spreadsheet and data-frame exports write for a missing value.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, missing_tokens=MISSING_TOKENS,
                   table: str = "table", multi_line: bool = False) -> DataFrame:
    """Read header CSV by column name with the declared types; missing-value tokens become null.

    Every column is read as text first (a supplied schema would bind by
    position), tokens are mapped to null, then values are cast by name;
    integer columns accept whole numbers written as ``3.0``.
    """
    opts = {"header": "true", "escape": '"', "inferSchema": "false", "mode": "FAILFAST",
            "nullValue": "\u0001", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if multi_line:
        opts["multiLine"] = "true"
    raw = spark.read.options(**opts).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: header lacks column(s) {missing}")

    def clean(c: Column) -> Column:
        return F.when(~c.isin(*missing_tokens), c)

    return raw.select(*[_typed(clean(F.col(f.name)), f.name, f.dataType).alias(f.name) for f in schema.fields])


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files holding JSON arrays of records (or one record per line) with a declared schema.

    A file holding one pretty-printed array is parsed whole, so large inputs
    should be split into many files.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path).select(*schema.fieldNames())


def with_file_order(df: DataFrame, name: str = "_seq") -> DataFrame:
    """Add a sortable arrival order for inputs without one: file, position in file, row.

    Only valid directly on a file scan, before any shuffle. Files are ordered
    by path, rows within a file by their split and position.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def with_arrival_number(df: DataFrame, name: str = "load_seq") -> DataFrame:
    """Number the rows of whole-file reads by file path, then by position in the file.

    Valid on multi-line CSV or JSON reads, where one task reads a whole file;
    how Spark packs files into tasks then makes no difference. The numbers
    have gaps. Only the list of file names, which planning the read needs
    anyway, is held by the driver.
    """
    files = [(path, i) for i, path in enumerate(sorted(df.inputFiles(), key=unquote))]
    numbers = df.sparkSession.createDataFrame(files, "_file string, _number long")
    row_bits = 33  # monotonically_increasing_id keeps the row within its task in the low bits
    placed = df.withColumns({
        "_file": F.input_file_name(),
        "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << row_bits) - 1)),
    })
    number = F.shiftleft(F.coalesce("_number", F.raise_error(F.lit("rows of an unlisted file")).cast("long")), row_bits) + F.col("_row")
    return placed.join(F.broadcast(numbers), "_file", "left").withColumn(name, number).drop("_file", "_row", "_number")


def read_raw_files(spark: SparkSession, folder: str) -> RawTables:
    """The six raw inputs from a folder of raw files, one subfolder per table.

    Job records, platforms, projects and calendar days are header CSV; workers
    and market regions are JSON arrays of records. Job files carry no arrival
    number: the first file by name holds the records received first. Quoted
    text may hold line breaks, so each file is read by one task; a large feed
    should arrive as many files.
    """
    def csv(name: str, schema: T.StructType) -> DataFrame:
        return read_delimited(spark, f"{folder.rstrip('/')}/{name}", schema, table=name, multi_line=True)

    def records(name: str) -> DataFrame:
        schema = schemas.RAW_TABLES[name]
        return conform_to_schema(read_json_records(spark, f"{folder.rstrip('/')}/{name}", schema), schema, name)

    sent = T.StructType([f for f in schemas.RAW_JOBS.fields if f.name not in ("load_seq", "ingested_at")])
    jobs = with_arrival_number(csv("job_transactions", sent)).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    return RawTables(
        jobs=conform_to_schema(jobs, schemas.RAW_JOBS, "job_transactions"),
        workers=records("workers"),
        platforms=csv("platforms", schemas.PLATFORMS),
        regions=records("market_regions"),
        projects=csv("projects", schemas.PROJECTS),
        calendar=csv("calendar_days", schemas.CALENDAR),
    )
