"""Raw job records and lookup tables to the cleaned star, with quality reports.

Stages are cut at written tables: the kept records are written once and read
back, because the medians, the fill, the quarantine and the summaries all
read them; the fact is written once and the reports read the written fact.
A lost executor then only recomputes the stage it was in.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gigstar import schemas
from gigstar.operators import profile
from gigstar.plans import fact as factplan
from gigstar.plans import quality
from gigstar.plans.reports import Star
from gigstar.sources.tables import RawTables, conform_to_schema

DIMENSIONS = {
    "dim_worker": schemas.RAW_WORKERS,
    "dim_platform": schemas.PLATFORMS,
    "dim_region": schemas.REGIONS,
    "dim_project": schemas.PROJECTS,
    "dim_date": schemas.CALENDAR,
}
QUARANTINE_SCHEMA = schemas.T.StructType(schemas.RAW_JOBS.fields + [schemas.T.StructField("reason", schemas.S)])


@dataclass(frozen=True)
class EtlResult:
    """Where the run wrote its tables, and those tables read back."""

    out_dir: str
    star: Star
    quarantined: DataFrame
    reports: dict[str, DataFrame]


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), schema, path.rsplit("/", 1)[-1])


def _write_all(writes: list[tuple[DataFrame, str]], parallel: int) -> None:
    """Run independent writes as concurrent Spark jobs; the first failure is raised."""
    if parallel <= 1:
        for df, path in writes:
            _write(df, path)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for f in [pool.submit(_write, df, path) for df, path in writes]:
            f.result()


def run_etl(spark: SparkSession, raw: RawTables, out_dir: str, parallel: int = 4) -> EtlResult:
    """Build and write the cleaned star under ``out_dir``; reports never stop the run.

    Written folders: ``fact_job_earnings``, the five ``dim_*`` tables,
    ``quarantine_jobs`` (kept records without a worker or a valid day, with a
    reason) and ``reports/<name>`` for each quality report. Writes that do
    not depend on each other run as concurrent jobs (``parallel`` at once).
    """
    out = out_dir.rstrip("/")
    rep = f"{out}/reports"
    dims = {
        "dim_worker": factplan.worker_dimension(raw.workers),
        "dim_platform": raw.platforms,
        "dim_region": raw.regions,
        "dim_project": raw.projects,
        "dim_date": raw.calendar,
    }

    # Stage 1: the first received record per job, written once; meanwhile the
    # raw input is profiled before anything is cleaned, and the dimensions written.
    _write_all(
        [(factplan.kept_records(raw.jobs), f"{out}/_stage/kept_jobs"),
         (profile.profile_duplicates(raw.jobs, ["job_id"]), f"{rep}/profile_duplicates"),
         (profile.profile_missing(raw.jobs), f"{rep}/profile_missing"),
         (profile.profile_whitespace(raw.jobs, "job_category", "load_seq", 3), f"{rep}/profile_whitespace")]
        + [(df, f"{out}/{name}") for name, df in dims.items()],
        parallel,
    )
    kept = _read(spark, f"{out}/_stage/kept_jobs", schemas.RAW_JOBS)

    # Stage 2: fact and quarantine from the kept records.
    built = factplan.build(raw.jobs, raw.platforms, raw.regions, raw.projects, kept=kept)
    _write_all(
        [(built.fact, f"{out}/fact_job_earnings"),
         (built.quarantined, f"{out}/quarantine_jobs"),
         (quality.cleaning_summary(raw.jobs, kept), f"{rep}/cleaning_summary")],
        parallel,
    )
    fact = _read(spark, f"{out}/fact_job_earnings", schemas.FACT)
    back = {name: _read(spark, f"{out}/{name}", DIMENSIONS[name]) for name in dims}
    star = Star(fact=fact, workers=back["dim_worker"], platforms=back["dim_platform"],
                regions=back["dim_region"], projects=back["dim_project"], calendar=back["dim_date"])

    # Stage 3: reports on the written fact.
    _write_all(
        [(quality.unmapped_keys(fact), f"{rep}/unmapped_keys"),
         (quality.orphan_workers(fact, star.workers), f"{rep}/orphan_workers"),
         (profile.describe(fact, schemas.FACT_MEASURES), f"{rep}/describe_measures")],
        parallel,
    )
    names = ["profile_duplicates", "profile_missing", "profile_whitespace", "cleaning_summary",
             "unmapped_keys", "orphan_workers", "describe_measures"]
    reports = {n: spark.read.parquet(f"{rep}/{n}") for n in names}
    quarantined = _read(spark, f"{out}/quarantine_jobs", QUARANTINE_SCHEMA)
    return EtlResult(out_dir=out, star=star, quarantined=quarantined, reports=reports)
