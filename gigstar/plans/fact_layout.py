"""Store the fact so that a day and a worker can each be looked up in few files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigstar import schemas


@dataclass(frozen=True)
class LaidOutFact:
    """The stored fact, and per file its rows and its smallest and largest day and worker."""

    fact: DataFrame
    ranges: DataFrame


def write_by_day_and_worker(fact: DataFrame, path: str, slices: int = 12) -> LaidOutFact:
    """Write the fact as ``slices`` times ``slices`` files or a few more, each with a range of days and of workers.

    The calendar is cut into slices of about equal rows, and Spark's range
    partitioning cuts the workers of each slice into as many parts. A day then
    lies in the files of one slice, and a worker in about one file of each.
    The job id completes the order, so even one worker's rows can be split.
    For files of a given size, ``slices`` grows with the square root of the
    fact. The files' ranges are written to ``<path>/ranges``.
    """
    days = fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    # The windows hold one row per day.
    everything = Window.partitionBy(F.lit(0))
    before = F.sum("n").over(everything.orderBy("date_id")) - F.col("n")
    days = days.select("date_id", F.floor(before * slices / F.sum("n").over(everything)).cast("int").alias("day_slice"))
    sliced = fact.join(F.broadcast(days), "date_id").select(*schemas.FACT.fieldNames(), "day_slice")
    dealt = sliced.repartitionByRange(slices * slices, "day_slice", "worker_id", "job_id")
    dealt.sortWithinPartitions("day_slice", "date_id", "worker_id").write.partitionBy("day_slice").parquet(f"{path}/fact")
    stored = fact.sparkSession.read.parquet(f"{path}/fact")
    edges = [f(c).alias(f"{n}_{c}") for c in ("date_id", "worker_id") for n, f in (("min", F.min), ("max", F.max))]
    stored.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"), *edges).coalesce(1).write.parquet(f"{path}/ranges")
    return LaidOutFact(stored.select(*schemas.FACT.fieldNames()), fact.sparkSession.read.parquet(f"{path}/ranges"))


def files_to_read(stored: LaidOutFact) -> DataFrame:
    """Per day and per worker: its rows, the files whose range holds it, and all files."""
    files = stored.ranges.count()

    def of(column: str) -> DataFrame:
        values = stored.fact.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        held = (F.col(f"min_{column}") <= F.col("value")) & (F.col(f"max_{column}") >= F.col("value"))
        found = values.join(F.broadcast(stored.ranges), held).groupBy("value", "row_count").agg(F.count(F.lit(1)).alias("files_to_read"))
        return found.select(F.lit(column).alias("filter_column"), F.col("value").cast("string").alias("filter_value"), "row_count", "files_to_read",
                            F.lit(files).cast("long").alias("file_count"))

    return reduce(DataFrame.unionByName, map(of, ("date_id", "worker_id")))
