"""Keep the job earnings fact current while job records arrive as a stream.

Design:

* Job records are read with Structured Streaming from a landing folder of
  Parquet files (any file source works the same way), in arrival order.
* Each micro-batch keeps the first record per job within the batch and writes
  it to ``kept/batch=<id>``. The write replaces that batch's folder, so a
  micro-batch replayed after a crash writes exactly the same rows: Spark's
  checkpoint plus idempotent batch folders give exactly-once results. Earlier
  batches are not read, so a batch costs the same however many came before.
* The fact depends on medians over *all* kept records, so it is derived from
  the store rather than appended: ``refresh_fact`` applies the first-per-job
  rule to all batches (a late record with a smaller ``load_seq`` still wins), the median
  fill, the lookups, the date key and the gap flag, and replaces the fact and
  quarantine tables.

No streaming state store is used: the kept-record store is the state, and
it is plain Parquet in the shared output folder, so it survives restarts and
lost executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigstar import schemas
from gigstar.operators.dedup import keep_first
from gigstar.operators.joins import sized_side
from gigstar.plans import fact as factplan
from gigstar.plans.incremental import FactStore
from gigstar.sources.tables import conform_to_schema

RAW_COLUMNS = [f.name for f in schemas.RAW_JOBS.fields]
STORE_SCHEMA = T.StructType(schemas.RAW_JOBS.fields + [T.StructField("batch", T.LongType())])


@dataclass(frozen=True)
class Lookups:
    """The fixed lookup tables the fact keys come from."""

    platforms: DataFrame
    regions: DataFrame
    projects: DataFrame


def _store_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/kept"


def ensure_store(spark: SparkSession, out_dir: str) -> None:
    """Create the kept-record store with its schema (an empty batch -1), if absent."""
    if read_store(spark, out_dir) is None:
        spark.createDataFrame([], schemas.RAW_JOBS).write.mode("overwrite").parquet(
            f"{_store_path(out_dir)}/batch=-1"
        )


def read_store(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Kept-record candidates written so far."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(_store_path(out_dir))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def keep_new_records(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the first record of each job in this batch; earlier batches are not read."""
    factplan.kept_records(batch).write.mode("overwrite").parquet(f"{_store_path(out_dir)}/batch={batch_id}")


def refresh_fact(spark: SparkSession, out_dir: str, lookups: Lookups) -> DataFrame:
    """Rebuild the fact and quarantine tables from the kept-record store; returns the fact."""
    out = out_dir.rstrip("/")
    store = read_store(spark, out)
    if store is None:
        raise RuntimeError("no job records have been ingested yet")
    records = store.select(*RAW_COLUMNS)
    factplan.keyed_records(records, lookups.platforms, lookups.regions, lookups.projects).write.mode("overwrite").parquet(f"{out}/kept_current")
    keyed = spark.read.parquet(f"{out}/kept_current")
    factplan.fact_from_keyed(factplan.fill_measures(keyed)).write.mode("overwrite").parquet(f"{out}/fact_job_earnings")
    # Only records that are set aside need their raw text again.
    faulty = keyed.filter(factplan.quarantine_reason(F.col("date_id")).isNotNull()).select(F.col("job_id").alias("_set_aside"))
    quarantined = factplan.quarantine(records).join(sized_side(faulty), F.col("job_id").eqNullSafe(F.col("_set_aside")), "left_semi")
    keep_first(quarantined, ["job_id"], ["load_seq"]).write.mode("overwrite").parquet(f"{out}/quarantine_jobs")
    return conform_to_schema(spark.read.parquet(f"{out}/fact_job_earnings"), schemas.FACT, "fact_job_earnings")


def job_record_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw job records as a stream from Parquet files, oldest file first."""
    return (
        spark.readStream.schema(schemas.RAW_JOBS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lookups: Lookups,
    max_files_per_trigger: int = 1,
    refresh_each_batch: bool = False,
) -> DataFrame:
    """Process every record available now, resuming from the checkpoint, then refresh the fact.

    With ``refresh_each_batch`` the fact is also rebuilt after every
    micro-batch, for readers who need it current during a long catch-up.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keep_new_records(batch, batch_id, out_dir)
        if refresh_each_batch:
            refresh_fact(spark, out_dir, lookups)

    ensure_store(spark, out_dir)
    query = (
        job_record_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return refresh_fact(spark, out_dir, lookups)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lookups: Lookups,
    interval: str = "1 minute",
    max_files_per_trigger: int = 100,
):
    """Start a long-running ingest that keeps the fact current; returns the StreamingQuery.

    Every ``interval`` the new files are processed as one micro-batch and the
    fact is rebuilt from the kept-record store. Stop it with ``query.stop()``;
    starting again with the same checkpoint resumes where it stopped. For
    large stores use ``extend_store``, which does not rebuild anything.
    """
    ensure_store(spark, out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keep_new_records(batch, batch_id, out_dir)
        refresh_fact(spark, out_dir, lookups)

    return (
        job_record_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=interval)
        .start()
    )


def extend_store(
    spark: SparkSession,
    landing_dir: str,
    store: FactStore,
    checkpoint_dir: str,
    interval: str | None = None,
    max_files_per_trigger: int = 100,
):
    """Start a query that takes each micro-batch into an incremental store; returns the StreamingQuery.

    Only the new records and the totals of the store are read, so a batch
    costs about the same however large the fact has become. A batch that is
    replayed after a stop changes nothing. Without ``interval``, the query ends once
    all records that have landed are in.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.load(batch, f"batch {batch_id}")
        batch.unpersist()

    writer = job_record_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(on_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
