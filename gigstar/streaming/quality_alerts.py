"""Watch arriving job records and raise an alert for each day on which too many have the same fault."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.functions.dates import utc_day
from gigstar.plans.fact import with_date_key, with_dimension_keys
from gigstar.streaming.fact_stream import Lookups

FAULTS = {
    "null_worker_id": "worker_id", "invalid_work_date": "date_id", "unmapped_platform_id": "platform_id",
    "unmapped_region_id": "region_id", "unmapped_project_id": "project_id", "missing_earnings_usd": "earnings_usd",
}
ALERTS = "alert_day date, fault string, faulty_records bigint, total_records bigint"


def daily_alerts(records: DataFrame, lookups: Lookups, limit_percent: float = 5.0, lateness: str = "1 hour") -> DataFrame:
    """Alerts of a stream of job records; each comes out once, after its day is over.

    A record counts on the UTC day of its arrival. Records with the same
    ``load_seq`` are copies and count once. A day is over when a record has
    arrived that is newer than its end by ``lateness``. Rows without a
    ``job_id`` only tell the time (see ``end_day``).
    """
    keyed = with_date_key(with_dimension_keys(records, lookups.platforms, lookups.regions, lookups.projects))
    keyed = keyed.withColumn("earnings_usd", F.nanvl("earnings_usd", F.lit(None).cast("double")))
    real = F.col("job_id").isNotNull()
    marks = [(real & F.col(c).isNull()).cast("int").alias(fault) for fault, c in FAULTS.items()]
    once = keyed.select("load_seq", "ingested_at", real.cast("int").alias("total_records"), *marks)
    once = once.withWatermark("ingested_at", lateness).dropDuplicates(["load_seq", "ingested_at"])
    days = once.groupBy(F.window("ingested_at", "1 day")).agg(*[F.sum(c).alias(c) for c in ("total_records", *FAULTS)])
    faults = F.explode(F.array(*[F.struct(F.lit(f).alias("fault"), F.col(f).alias("faulty_records")) for f in FAULTS])).alias("found")
    found = days.select(utc_day("window.start").alias("alert_day"), "total_records", faults)
    return found.filter(F.col("found.faulty_records") * 100 > F.col("total_records") * limit_percent).select("alert_day", "found.*", "total_records").select(
        "alert_day", "fault", "faulty_records", "total_records")


def end_day(spark: SparkSession, landing_dir: str, at: dt.datetime) -> None:
    """Land a row that only says that ``at`` has passed, so that the days before it close without a newer record."""
    row = {f.name: None for f in schemas.RAW_JOBS.fields} | {"load_seq": -1, "ingested_at": at}
    spark.createDataFrame([tuple(row.values())], schemas.RAW_JOBS).coalesce(1).write.mode("append").parquet(landing_dir)


def watch_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, lookups: Lookups, limit_percent: float = 5.0) -> DataFrame:
    """Process every record that has landed since the last call, then return all alerts so far.

    The records of a call may lie in any order, those of later calls must be
    newer. Counts and progress are kept in ``checkpoint_dir``, and Spark's file
    sink commits each batch once, so a stop neither loses nor repeats an alert.
    """
    records = spark.readStream.schema(schemas.RAW_JOBS).parquet(landing_dir)
    query = (
        daily_alerts(records, lookups, limit_percent).writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(ALERTS).parquet(out_dir)
