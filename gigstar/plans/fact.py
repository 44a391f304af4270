"""From raw job records to the job earnings fact.

Order matters and follows the cleaning rules: keep the first received record
per job, clean text, fill the five measures with medians taken over all kept
records, look up the dimension keys case-blind, derive the date key and the
gap flag, and set aside records that cannot enter the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.functions.dates import date_key, parse_date_text
from gigstar.functions.numeric import nan_to_null
from gigstar.operators.dedup import keep_first
from gigstar.operators.impute import impute_median
from gigstar.operators.lookup import lookup_key
from gigstar.operators.quantiles import DEFAULT_ACCURACY
from gigstar.operators.text_cleaning import case_alias_map, standardize_aliases, trim_text

RAW_COLUMNS = [f.name for f in schemas.RAW_JOBS.fields]
FACT_COLUMNS = [f.name for f in schemas.FACT.fields]
KEYED_COLUMNS = [c for c in FACT_COLUMNS if c != "is_gap_day"]


def _without_nan(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns({f.name: nan_to_null(f.name) for f in schemas.RAW_JOBS.fields if f.dataType == schemas.D})


def kept_records(jobs: DataFrame) -> DataFrame:
    """The first received record (smallest ``load_seq``) of each ``job_id``, all raw columns."""
    return keep_first(_without_nan(jobs), ["job_id"], ["load_seq"]).select(*RAW_COLUMNS)


def keyed_records(jobs: DataFrame, platforms: DataFrame, regions: DataFrame, projects: DataFrame,
                  with_order: bool = False) -> DataFrame:
    """The first received record of each ``job_id`` with dimension keys and measures only.

    ``with_order`` keeps ``load_seq`` as well.

    Keys are looked up where the records are scanned, so that numbers and not
    the raw texts (up to kilobytes each) are shuffled to find the first record.
    """
    keyed = with_date_key(with_dimension_keys(_without_nan(jobs), platforms, regions, projects))
    first = keep_first(keyed.select(*KEYED_COLUMNS, "load_seq"), ["job_id"], ["load_seq"])
    return first if with_order else first.drop("load_seq")


def keyed_records_by_load(jobs: DataFrame, platforms: DataFrame, regions: DataFrame, projects: DataFrame, load: Column) -> DataFrame:
    """What ``keyed_records`` gives for each of several loads, every load with all records of the loads before it.

    ``load`` numbers the first load that has a record (null: none has it).
    Returns ``keyed_records``' columns with that ``load`` and with
    ``replaced_in``, the first load that has an earlier record of the same job
    (null: none), so keys are looked up once for all loads.
    """
    keyed = with_date_key(with_dimension_keys(_without_nan(jobs).withColumn("load", load).filter("load is not null"), platforms, regions, projects))
    first = keep_first(keyed.select(*KEYED_COLUMNS, "load_seq", "load"), ["job_id", "load"], ["load_seq"])  # at most one row per job and load
    before = Window.partitionBy("job_id").orderBy("load_seq").rowsBetween(Window.unboundedPreceding, -1)
    return first.withColumn("replaced_in", F.min("load").over(before)).filter("replaced_in is null or replaced_in > load").drop("load_seq")


def clean_text(jobs: DataFrame, platforms: DataFrame, regions: DataFrame) -> DataFrame:
    """Known case aliases of platform and region names, then outer white space removed."""
    out = standardize_aliases(jobs, "platform", case_alias_map(platforms, "platform_name"))
    out = standardize_aliases(out, "client_region", case_alias_map(regions, "region"))
    return trim_text(out, schemas.JOB_TEXT_COLUMNS)


def fill_measures(kept: DataFrame, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fill the five imputed measures with their median over all kept records."""
    return impute_median(kept, schemas.IMPUTED_MEASURES, exact, accuracy)


def with_dimension_keys(jobs: DataFrame, platforms: DataFrame, regions: DataFrame,
                        projects: DataFrame) -> DataFrame:
    """Add ``platform_id``, ``region_id`` and ``project_id`` by case-blind lookup."""
    out = lookup_key(jobs, platforms, [("platform", "platform_name")], "platform_id")
    out = lookup_key(out, regions, [("client_region", "region")], "region_id")
    return lookup_key(out, projects, [("project_type", "project_type"), ("job_category", "job_category")],
                      "project_id")


def with_date_key(jobs: DataFrame, column: str = "work_date") -> DataFrame:
    """Add ``date_id`` (yyyyMMdd) for strictly valid day text, else null; no calendar lookup."""
    return jobs.withColumn("date_id", date_key(parse_date_text(column)))


def gap_flag(earnings: str = "earnings_usd", completed: str = "job_completed"):
    """1 when earnings are null or 0, or completions are 0; else 0 (never null)."""
    e, c = F.col(earnings), F.col(completed)
    return F.when(e.isNull() | (e == 0) | (c == 0), F.lit(1)).otherwise(F.lit(0)).cast("int")


def quarantine_reason(day: Column):
    """Why a record with this work day cannot enter the fact, or null when it can."""
    return F.when(F.col("worker_id").isNull(), F.lit("null_worker_id")).when(day.isNull(), F.lit("invalid_work_date"))


def quarantine(kept: DataFrame) -> DataFrame:
    """Kept records with a null worker or an invalid work date, all raw columns plus ``reason``."""
    return kept.withColumn("reason", quarantine_reason(parse_date_text("work_date"))).filter(F.col("reason").isNotNull())


@dataclass(frozen=True)
class FactBuild:
    """The fact and what the build set aside, from one shared plan."""

    kept: DataFrame
    filled: DataFrame
    fact: DataFrame
    quarantined: DataFrame


def fact_from_filled(filled: DataFrame, platforms: DataFrame, regions: DataFrame,
                     projects: DataFrame) -> DataFrame:
    """Fact rows from kept, median-filled records."""
    return fact_from_keyed(with_date_key(with_dimension_keys(filled, platforms, regions, projects)))


def fact_from_keyed(filled: DataFrame) -> DataFrame:
    """Fact rows from median-filled records that have their dimension keys."""
    valid = filled.filter(F.col("worker_id").isNotNull() & F.col("date_id").isNotNull())
    return valid.withColumn("is_gap_day", gap_flag()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FACT.fields]
    )


def build(jobs: DataFrame, platforms: DataFrame, regions: DataFrame, projects: DataFrame,
          kept: DataFrame | None = None, exact: bool = True) -> FactBuild:
    """Build the fact from raw job records (or from already kept records)."""
    kept = kept_records(jobs) if kept is None else kept
    # Lookups compare trimmed text case-blind, so the alias and trim steps of
    # clean_text cannot change a key and are left out of the fact path.
    filled = fill_measures(kept, exact)
    fact = fact_from_filled(filled, platforms, regions, projects)
    return FactBuild(kept=kept, filled=filled, fact=fact, quarantined=quarantine(kept))


def build_fact(jobs: DataFrame, platforms: DataFrame, regions: DataFrame, projects: DataFrame) -> DataFrame:
    """The 15-column job earnings fact, one row per job that has a worker and a valid day."""
    return build(jobs, platforms, regions, projects).fact


def worker_dimension(workers: DataFrame) -> DataFrame:
    """Worker profiles as received, exact repeats collapsed; conflicting profiles kept."""
    return workers.select("worker_id", "experience_level", "primary_skill").distinct()
