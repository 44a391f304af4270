"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function reads ``<tables_dir>/<table>.parquet`` with the declared
schemas and returns a DataFrame (lazy, unless the job itself writes tables).
Jobs that write take their output location from ``spark.checkpoint.dir``
(see ``gigstar.session.work_dir``) unless one is passed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.operators import profile
from gigstar.operators.impute import impute_median as _impute
from gigstar.operators.lookup import lookup_key
from gigstar.operators.text_cleaning import case_alias_map, standardize_aliases, trim_text
from gigstar.plans import fact as factplan
from gigstar.plans import quality, reports
from gigstar.plans.reports import Star
from gigstar.session import stage
from gigstar.sources.tables import RawTables, read_raw_tables, read_table, table_path


def raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return read_raw_tables(spark, tables_dir)


def kept_jobs(raw: RawTables, *columns: str) -> DataFrame:
    """First record per job, all or some columns, written once and read back: every branch of a job reuses it."""
    return stage(factplan.kept_records(raw.jobs).select(*columns or "*"), "kept-jobs")


def star_from_raw(raw: RawTables) -> tuple[Star, DataFrame]:
    """The star, and per job record that cannot enter its fact ``job_id`` and ``reason``.

    The fact is written once: reports read it several times.
    """
    keyed = stage(factplan.keyed_records(raw.jobs, raw.platforms, raw.regions, raw.projects), "keyed-jobs")
    set_aside = keyed.select("job_id", factplan.quarantine_reason(F.col("date_id")).alias("reason"))
    return _star(stage(factplan.fact_from_keyed(factplan.fill_measures(keyed)), "fact"), raw), set_aside.filter("reason is not null")


def _star(fact: DataFrame, raw: RawTables) -> Star:
    return Star(fact=fact, workers=factplan.worker_dimension(raw.workers), platforms=raw.platforms,
                regions=raw.regions, projects=raw.projects, calendar=raw.calendar)


def stars_by_load(raw: RawTables, load: Column, loads: int) -> Iterator[Star]:
    """The star of each of several loads, numbered from 0, which have ever more of the job records.

    ``load`` numbers the first load that has a record. Records are keyed once
    for all loads; medians and facts are those of each load's own records. The
    facts are not written, as storing a star reads its fact only once.
    """
    keyed = stage(factplan.keyed_records_by_load(raw.jobs, raw.platforms, raw.regions, raw.projects, load), "keyed-jobs")
    for n in range(loads):
        held = keyed.filter((F.col("load") <= n) & (F.col("replaced_in").isNull() | (F.col("replaced_in") > n)))
        yield _star(factplan.fact_from_keyed(factplan.fill_measures(held.drop("load", "replaced_in"))), raw)


def star(spark: SparkSession, tables_dir: str) -> Star:
    return star_from_raw(raw_tables(spark, tables_dir))[0]


# --- sources ---------------------------------------------------------------------

def read_job_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw job records with the declared schema, bound by name; NaN as null."""
    return read_table(spark, table_path(tables_dir, "job_transactions"), schemas.RAW_JOBS, "job_transactions")


def read_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw worker profiles with the declared schema, unchanged."""
    return read_table(spark, table_path(tables_dir, "workers"), schemas.RAW_WORKERS, "workers")


# --- cleaning --------------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First received record (smallest load_seq) of each job."""
    return factplan.kept_records(read_job_transactions(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records with the five measures filled by their exact median."""
    columns = ["job_id", *schemas.IMPUTED_MEASURES, "job_completed", "job_duration_days", "marketing_spend"]
    kept = kept_jobs(raw_tables(spark, tables_dir), *columns)
    return _impute(kept, schemas.IMPUTED_MEASURES, exact=True).select(*columns)


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As impute_median with single-pass approximate medians, for very large inputs."""
    columns = ["job_id", *schemas.IMPUTED_MEASURES, "job_completed", "job_duration_days", "marketing_spend"]
    kept = kept_jobs(raw_tables(spark, tables_dir), *columns)
    return _impute(kept, schemas.IMPUTED_MEASURES, exact=False).select(*columns)


def standardize_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform and region spellings with exact case aliases replaced, every raw row."""
    raw = raw_tables(spark, tables_dir)
    out = standardize_aliases(raw.jobs, "platform", case_alias_map(raw.platforms, "platform_name"))
    out = standardize_aliases(out, "client_region", case_alias_map(raw.regions, "region"))
    return out.select("job_id", "load_seq", "platform", "client_region")


def trim_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five text columns of every raw row with outer white space removed."""
    jobs = read_job_transactions(spark, tables_dir)
    return trim_text(jobs, schemas.JOB_TEXT_COLUMNS).select("job_id", "load_seq", *schemas.JOB_TEXT_COLUMNS)


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after deduplication; missing, filled and still missing values."""
    raw = raw_tables(spark, tables_dir)
    return quality.cleaning_summary(raw.jobs, kept_jobs(raw))


def conform_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worker dimension: distinct profiles as received."""
    return factplan.worker_dimension(read_workers(spark, tables_dir))


def _kept_trimmed(spark: SparkSession, tables_dir: str) -> tuple[RawTables, DataFrame]:
    raw = raw_tables(spark, tables_dir)
    return raw, trim_text(factplan.kept_records(raw.jobs), schemas.JOB_TEXT_COLUMNS)


def lookup_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """platform_id for each kept job by case-blind match of its trimmed platform text."""
    raw, kept = _kept_trimmed(spark, tables_dir)
    return lookup_key(kept, raw.platforms, [("platform", "platform_name")], "platform_id").select(
        "job_id", "platform", "platform_id"
    )


def lookup_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """region_id for each kept job by case-blind match of its trimmed client region."""
    raw, kept = _kept_trimmed(spark, tables_dir)
    return lookup_key(kept, raw.regions, [("client_region", "region")], "region_id").select(
        "job_id", "client_region", "region_id"
    )


def lookup_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """project_id for each kept job by case-blind match of project type and category."""
    raw, kept = _kept_trimmed(spark, tables_dir)
    return lookup_key(
        kept, raw.projects, [("project_type", "project_type"), ("job_category", "job_category")], "project_id"
    ).select("job_id", "project_type", "job_category", "project_id")


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse-typed keys of every kept job, before quarantine: nulls stay null."""
    raw, kept = _kept_trimmed(spark, tables_dir)
    keyed = factplan.with_dimension_keys(kept, raw.platforms, raw.regions, raw.projects)
    return keyed.select(
        "job_id", F.col("worker_id").cast("string").alias("worker_id"),
        F.col("platform_id").cast("int").alias("platform_id"),
        F.col("region_id").cast("int").alias("region_id"),
        F.col("project_id").cast("int").alias("project_id"),
    )


def derive_date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """yyyyMMdd key of every raw row's work date; null unless exactly a real yyyy-MM-dd day."""
    jobs = read_job_transactions(spark, tables_dir)
    return factplan.with_date_key(jobs).select("job_id", "load_seq", "work_date", "date_id")


def flag_gap_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-day flag of every kept, median-filled job record."""
    kept = kept_jobs(raw_tables(spark, tables_dir), "job_id", "earnings_usd", "job_completed")
    return _impute(kept, ["earnings_usd"], exact=True).select("job_id", factplan.gap_flag().alias("is_gap_day"))


def quarantine_invalid_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept job records with a null worker or an invalid work date, with the reason."""
    return factplan.quarantine(dedup_keep_first(spark, tables_dir))


def job_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each job record with the period in which it was the latest."""
    from gigstar.operators.history import record_versions

    jobs = read_job_transactions(spark, tables_dir)
    return record_versions(jobs, "job_id", "load_seq", "ingested_at")


def earnings_prediction(spark: SparkSession, tables_dir: str, cutoff: str = "2026-10-01") -> DataFrame:
    """Predicted beside actual earnings of the jobs from ``cutoff`` on, learned from the earlier ones."""
    from gigstar.plans.prediction import predict_later_jobs

    raw = raw_tables(spark, tables_dir)
    return predict_later_jobs(raw, kept_jobs(raw), cutoff)


def suggest_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored name that each unmatched platform, region or project text probably means."""
    from gigstar.plans.suggestions import suggest_names

    return suggest_names(raw_tables(spark, tables_dir))


def reports_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report as it stood at each past month end."""
    from gigstar.plans.as_known import reports_as_known

    return reports_as_known(raw_tables(spark, tables_dir))


def same_worker_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What platforms pay the same worker for the same kind of work, relative to each other."""
    from gigstar.plans.fair_pay import same_worker_pay

    return same_worker_pay(spark, raw_tables(spark, tables_dir))


# --- the fact and its reports ---------------------------------------------------------

def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job earnings fact from raw records."""
    return star(spark, tables_dir).fact


def _report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(star(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


job_earnings_detailed = _report(reports.job_earnings_detailed)
platform_summary = _report(reports.platform_summary)
worker_performance = _report(reports.worker_performance)
regional_analysis = _report(reports.regional_analysis)
monthly_trends = _report(reports.monthly_trends)
platform_comparison = _report(reports.platform_comparison)
avg_earnings_by_platform = _report(reports.avg_earnings_by_platform)
platform_yearly_earnings = _report(reports.platform_yearly_earnings)
platform_yoy_growth = _report(reports.platform_yoy_growth)
worker_retention = _report(reports.worker_retention)
weekend_vs_weekday = _report(reports.weekend_vs_weekday)
region_earnings_vs_cost = _report(reports.region_earnings_vs_cost)
top_workers = _report(reports.top_workers)
top_workers_with_rate = _report(reports.top_workers_with_rate)
platform_ranking = _report(reports.platform_ranking)
monthly_report = _report(reports.monthly_report)
region_ranking = _report(reports.region_ranking)
high_performers = _report(reports.high_performers)
marketing_effectiveness = _report(reports.marketing_effectiveness)
seasonal_trends = _report(reports.seasonal_trends)
experience_earnings = _report(reports.experience_earnings)
worker_monthly_earnings = _report(reports.worker_monthly_earnings)
platform_share_by_region = _report(reports.platform_share_by_region)
worker_churn = _report(reports.worker_churn)
worker_income_gaps = _report(reports.worker_income_gaps)
client_region_mix_by_worker = _report(reports.client_region_mix_by_worker)
orphan_counts = _report(quality.orphan_counts)
foreign_key_violations = _report(quality.foreign_key_violations)
unique_violations = _report(quality.unique_violations)
not_null_violations = _report(quality.not_null_violations)
check_violations = _report(quality.check_violations)
enforce_constraints = _report(quality.enforce_constraints)


def worker_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long workers stay, per experience level, with those still active taken into account."""
    from gigstar.plans.activity import worker_survival

    return worker_survival(star(spark, tables_dir))


def active_workers_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a small summary of each month's workers, then answer every run of months from the summaries."""
    from gigstar.plans.activity import active_workers_by_period, monthly_worker_summaries

    path = f"{_out(spark, out_dir, 'activity')}/monthly_workers-{uuid.uuid4().hex[:12]}"
    monthly_worker_summaries(star(spark, tables_dir)).coalesce(1).write.parquet(path)
    return active_workers_by_period(spark.read.parquet(path))


def fact_layout_by_day_and_worker(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact for lookups by day and by worker; the files that each lookup reads."""
    from gigstar.plans.fact_layout import files_to_read, write_by_day_and_worker

    path = f"{_out(spark, out_dir, 'layout')}/by-day-and-worker-{uuid.uuid4().hex[:12]}"
    return files_to_read(write_by_day_and_worker(build_fact(spark, tables_dir), path))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fact rows with the smallest job_id."""
    return reports.preview_rows(build_fact(spark, tables_dir), "job_id", 5)


def unmapped_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose platform, region or project found no dimension row."""
    return quality.unmapped_keys(build_fact(spark, tables_dir))


def orphan_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fact worker ids missing from the worker dimension: count and first five."""
    s = star(spark, tables_dir)
    return quality.orphan_workers(s.fact, s.workers)


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact earnings flagged when beyond 1.5 interquartile ranges of the quartiles."""
    return quality.flag_outliers(build_fact(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each gap-day flag value in the fact."""
    return profile.value_counts(build_fact(spark, tables_dir), "is_gap_day")


def describe_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the eight fact measures."""
    return profile.describe(build_fact(spark, tables_dir), schemas.FACT_MEASURES, exact=True)


def describe_measures_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_measures with single-pass approximate quartiles."""
    return profile.describe(build_fact(spark, tables_dir), schemas.FACT_MEASURES, exact=False)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the six star tables."""
    return profile.row_counts(star(spark, tables_dir).tables())


# --- raw profiles ----------------------------------------------------------------------

def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, distinct job ids and rows beyond the first per job id."""
    return profile.profile_duplicates(read_job_transactions(spark, tables_dir), ["job_id"])


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percent for each raw job column that has any."""
    return profile.profile_missing(read_job_transactions(spark, tables_dir))


def profile_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw job categories with outer white space: count and first three received."""
    return profile.profile_whitespace(read_job_transactions(spark, tables_dir), "job_category", "load_seq", 3)


def profile_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct platform and region spellings before and after cleaning."""
    raw = raw_tables(spark, tables_dir)
    cleaned = factplan.clean_text(factplan.kept_records(raw.jobs), raw.platforms, raw.regions)
    return quality.profile_distinct_values(raw.jobs, cleaned)


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated calendar covering the years of the job records' valid work days."""
    from gigstar.plans.calendar import calendar_for_jobs

    return calendar_for_jobs(read_job_transactions(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival month: records received, dated and arriving over 30 days late."""
    return quality.late_arrivals(read_job_transactions(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated quality metrics over raw and cleaned job data."""
    raw = raw_tables(spark, tables_dir)
    s, set_aside = star_from_raw(raw)
    return quality.data_quality_report(raw.jobs, s.fact, s.workers, set_aside)


# --- jobs that write ------------------------------------------------------------------

def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    from gigstar.session import work_dir

    return out_dir or work_dir(spark, label)


def etl_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Run the cleaning job and return its result (tables written under ``out_dir``)."""
    from gigstar.plans.etl import run_etl

    return run_etl(spark, raw_tables(spark, tables_dir), _out(spark, out_dir, "etl"))


def etl_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned star, quarantine and quality reports; return the written fact."""
    return etl_run(spark, tables_dir, out_dir).star.fact


def etl_from_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning run on raw CSV and JSON files, one subfolder per table; return the written fact."""
    from gigstar.plans.etl import run_etl
    from gigstar.sources.raw_files import read_raw_files

    # The files are parsed once; every later step reads the parsed rows.
    read = read_raw_files(spark, files_dir)
    raw = RawTables(**{name: stage(df, f"parsed-{name}") for name, df in vars(read).items()})
    return run_etl(spark, raw, _out(spark, out_dir, "etl")).star.fact


def export_cleaned_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six cleaned tables as header CSV folders; rows written per table."""
    from gigstar.sources.csv_tables import export_csv_tables

    result = etl_run(spark, tables_dir, out_dir)
    return export_csv_tables(result.star.tables(), f"{result.out_dir}/csv")


def read_cleaned_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the cleaned tables as CSV, read them back typed by header name; return the fact."""
    from gigstar.plans.etl import DIMENSIONS
    from gigstar.sources.csv_tables import export_csv_tables, read_csv_tables

    result = etl_run(spark, tables_dir, out_dir)
    export_csv_tables(result.star.tables(), f"{result.out_dir}/csv")
    tables = read_csv_tables(
        spark, f"{result.out_dir}/csv", {**DIMENSIONS, "fact_job_earnings": schemas.FACT},
        multi_line=frozenset({"dim_worker", "dim_platform", "dim_region", "dim_project"}),
    )
    return tables["fact_job_earnings"]


def _warehouse(spark: SparkSession, out_dir: str | None, label: str):
    from gigstar.plans.warehouse import Warehouse

    return Warehouse(spark, f"{_out(spark, out_dir, label)}/warehouse")


def load_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the five dimensions to empty warehouse tables with audit stamps; rows loaded."""
    result = etl_run(spark, tables_dir, out_dir)
    wh = _warehouse(spark, result.out_dir, "load")
    rows = [(name, wh.load_dimension(name, df)) for name, df in result.star.tables().items()
            if name != "fact_job_earnings"]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def load_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the fact to an empty warehouse table with a load stamp; rows loaded."""
    wh = _warehouse(spark, out_dir, "load")
    n = wh.load_fact(build_fact(spark, tables_dir))
    return spark.createDataFrame([("fact_job_earnings", n)], "table_name string, rows_loaded bigint")


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker dimension rows stamped with a fixed load time (2027-01-01 00:00:00 UTC)."""
    import datetime as dt

    from gigstar.plans.warehouse import with_audit_columns

    return with_audit_columns(conform_dimension(spark, tables_dir), dt.datetime(2027, 1, 1), updated=True)


def layout_and_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by month and sorted, with statistics; return it read back."""
    from gigstar.plans.warehouse import TableSet

    tables = TableSet(spark, f"{_out(spark, out_dir, 'layout')}/layout-{uuid.uuid4().hex[:12]}")
    tables.load_fact(build_fact(spark, tables_dir))
    tables.analyze("fact_job_earnings")
    return tables.table("fact_job_earnings").select(*schemas.FACT.fieldNames(), "date_month")


def full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the six warehouse tables, register the five views; rows per table."""
    result = etl_run(spark, tables_dir, out_dir)
    return _warehouse(spark, result.out_dir, "refresh").full_refresh(result.star)


def _run_row(wh, run_id: int) -> DataFrame:
    return wh.run_log().filter(F.col("etl_run_id") == run_id)


def warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the cleaned star and load it only if valid; return this run's log row."""
    from gigstar.plans.warehouse import load_warehouse

    result = etl_run(spark, tables_dir, out_dir)
    wh = _warehouse(spark, result.out_dir, "load")
    run = load_warehouse(wh, result.star, raise_on_failure=False)
    return _run_row(wh, run.run_id)


def run_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two validated loads of the same tables into a new warehouse; the whole run log."""
    from gigstar.plans.warehouse import load_warehouse

    result = etl_run(spark, tables_dir, out_dir)
    wh = _warehouse(spark, result.out_dir, "load")
    for _ in range(2):
        load_warehouse(wh, result.star, raise_on_failure=False)
    return wh.run_log()


def warehouse_reopen(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a warehouse, try a validated load on it, then open it by location in another session.

    Returns ``relation_name, relation_type, record_count`` of the six tables
    and five report views as that session counts them by SQL.
    """
    from gigstar.plans.warehouse import Warehouse, load_warehouse

    result = etl_run(spark, tables_dir, out_dir)
    wh = _warehouse(spark, result.out_dir, "reopen")
    wh.full_refresh(result.star)
    load_warehouse(wh, result.star, raise_on_failure=False)
    later = Warehouse(spark.newSession(), wh.location)
    return spark.createDataFrame(later.relation_counts(), "relation_name string, relation_type string, record_count bigint")


def refresh_and_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled run: set bad rows aside, load the rest as the warehouse, publish all reports.

    The rows set aside (table, key, broken rules) and the reports are written
    under ``<out>/published-<id>``. Returns ``report, row_count, status,
    records_loaded, records_set_aside``. A load that fails is logged and raised.
    """
    from gigstar.plans.set_aside import split_star
    from gigstar.plans.warehouse import load_warehouse

    result = etl_run(spark, tables_dir, out_dir)
    published = f"{result.out_dir}/published-{uuid.uuid4().hex[:12]}"
    split = split_star(result.star)
    split.set_aside.write.parquet(f"{published}/set_aside")
    aside = spark.read.parquet(f"{published}/set_aside").count()
    wh = _warehouse(spark, result.out_dir, "load")
    run = load_warehouse(wh, split.star)
    stored = wh.star()

    def publish(name: str) -> int:
        path = f"{published}/{name}"
        PUBLISHED_REPORTS[name](stored).write.parquet(path)
        return spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(publish, PUBLISHED_REPORTS))
    rows = [(name, n, run.status, run.records_processed, aside) for name, n in zip(PUBLISHED_REPORTS, counts)]
    return spark.createDataFrame(
        rows, "report string, row_count bigint, status string, records_loaded bigint, records_set_aside bigint")


PUBLISHED_REPORTS = {
    "platform_summary": reports.platform_summary,
    "worker_performance": reports.worker_performance,
    "regional_analysis": reports.regional_analysis,
    "monthly_trends": reports.monthly_trends,
    "job_earnings_detailed": reports.job_earnings_detailed,
    "avg_earnings_by_platform": reports.avg_earnings_by_platform,
    "region_earnings_vs_cost": reports.region_earnings_vs_cost,
    "top_workers": reports.top_workers,
    "platform_comparison": reports.platform_comparison,
    "platform_yearly_earnings": reports.platform_yearly_earnings,
    "worker_retention": reports.worker_retention,
    "weekend_vs_weekday": reports.weekend_vs_weekday,
    "top_workers_with_rate": reports.top_workers_with_rate,
    "platform_ranking": reports.platform_ranking,
    "monthly_report": reports.monthly_report,
    "region_ranking": reports.region_ranking,
    "high_performers": reports.high_performers,
}
