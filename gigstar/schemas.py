"""Declared table specs for the raw inputs and the earnings warehouse.

Each spec carries the Spark schema (column order is output order) plus the
keys, required columns and value rules that the constraint checks enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """A value rule on one column; a null value always passes."""

    column: str
    low: float | None = None
    high: float | None = None
    low_strict: bool = False
    allowed: tuple | None = None

    def holds(self, c: Column | None = None) -> Column:
        c = F.col(self.column) if c is None else c
        cond = F.lit(True)
        if self.allowed is not None:
            cond = c.isin(*self.allowed)
        if self.low is not None:
            cond = cond & ((c > self.low) if self.low_strict else (c >= self.low))
        if self.high is not None:
            cond = cond & (c <= self.high)
        return c.isNull() | cond


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

# --- raw inputs --------------------------------------------------------------

RAW_JOBS = _struct(
    ("job_id", L), ("worker_id", S), ("work_date", S), ("platform", S),
    ("client_region", S), ("project_type", S), ("job_category", S),
    ("payment_method", S), ("earnings_usd", D), ("job_completed", L),
    ("job_duration_days", L), ("hourly_rate", D), ("job_success_rate", D),
    ("client_rating", D), ("rehire_rate", D), ("marketing_spend", D),
    ("load_seq", L), ("ingested_at", T.TimestampType()),
)

RAW_WORKERS = _struct(("worker_id", S), ("experience_level", S), ("primary_skill", S))

PLATFORMS = _struct(("platform_id", I), ("platform_name", S), ("category", S), ("payment_cycle", S))

REGIONS = _struct(("region_id", I), ("region", S), ("cost_of_living_index", D))

PROJECTS = _struct(("project_id", I), ("project_type", S), ("job_category", S))

CALENDAR = _struct(
    ("date_id", I), ("full_date", T.DateType()), ("year", I), ("quarter", I),
    ("month_number", I), ("month_name", S), ("day_of_week", S),
    ("is_weekend", I), ("is_holiday", I),
)

# Text columns of job records that are cleaned of outer white space.
JOB_TEXT_COLUMNS = ("platform", "client_region", "project_type", "job_category", "payment_method")

# Measures filled with their median after deduplication.
IMPUTED_MEASURES = ("earnings_usd", "hourly_rate", "client_rating", "job_success_rate", "rehire_rate")

# The eight measures carried by the fact, in fact column order.
FACT_MEASURES = (
    "earnings_usd", "job_completed", "job_duration_days", "hourly_rate",
    "job_success_rate", "client_rating", "rehire_rate", "marketing_spend",
)

# --- warehouse ---------------------------------------------------------------

FACT = _struct(
    ("job_id", L), ("worker_id", S), ("platform_id", I), ("region_id", I),
    ("project_id", I), ("date_id", I), ("earnings_usd", D), ("job_completed", L),
    ("job_duration_days", L), ("hourly_rate", D), ("job_success_rate", D),
    ("client_rating", D), ("rehire_rate", D), ("marketing_spend", D),
    ("is_gap_day", I),
)

RUN_LOG = _struct(
    ("etl_run_id", L), ("etl_timestamp", T.TimestampType()), ("records_processed", L),
    ("status", S), ("error_message", S), ("run_duration_seconds", D),
)

DIM_WORKER_SPEC = TableSpec(
    "dim_worker", RAW_WORKERS, primary_key=("worker_id",), required=("worker_id",),
)
DIM_PLATFORM_SPEC = TableSpec(
    "dim_platform", PLATFORMS, primary_key=("platform_id",),
    unique_keys=(("platform_name",),), required=("platform_id", "platform_name"),
)
DIM_REGION_SPEC = TableSpec(
    "dim_region", REGIONS, primary_key=("region_id",),
    unique_keys=(("region",),), required=("region_id", "region"),
)
DIM_PROJECT_SPEC = TableSpec(
    "dim_project", PROJECTS, primary_key=("project_id",),
    unique_keys=(("project_type", "job_category"),),
    required=("project_id", "project_type", "job_category"),
)
DIM_DATE_SPEC = TableSpec(
    "dim_date", CALENDAR, primary_key=("date_id",), unique_keys=(("full_date",),),
    required=tuple(f.name for f in CALENDAR.fields),
    rules=(
        Rule("is_weekend", allowed=(0, 1)),
        Rule("is_holiday", allowed=(0, 1)),
        Rule("month_number", low=1, high=12),
        Rule("quarter", low=1, high=4),
    ),
)
FACT_SPEC = TableSpec(
    "fact_job_earnings", FACT, primary_key=("job_id",),
    required=("job_id", "worker_id", "date_id", "is_gap_day"),
    rules=(
        Rule("earnings_usd", low=0),
        Rule("job_duration_days", low=0, low_strict=True),
        Rule("hourly_rate", low=0),
        Rule("job_success_rate", low=0, high=100),
        Rule("client_rating", low=0, high=5),
        Rule("rehire_rate", low=0, high=100),
        Rule("marketing_spend", low=0),
        Rule("is_gap_day", allowed=(0, 1)),
    ),
    foreign_keys={
        "worker_id": "dim_worker", "platform_id": "dim_platform", "region_id": "dim_region",
        "project_id": "dim_project", "date_id": "dim_date",
    },
)
RUN_LOG_SPEC = TableSpec(
    "etl_metadata", RUN_LOG, primary_key=("etl_run_id",),
    rules=(Rule("status", allowed=("SUCCESS", "FAILED", "RUNNING")),),
)

# Star tables in warehouse order: the five dimensions, then the fact.
STAR_SPECS = (DIM_WORKER_SPEC, DIM_PLATFORM_SPEC, DIM_REGION_SPEC, DIM_PROJECT_SPEC, DIM_DATE_SPEC, FACT_SPEC)
STAR_TABLES = tuple(s.name for s in STAR_SPECS)
SPEC_BY_TABLE = {s.name: s for s in STAR_SPECS}

# Raw input table names, as the sources deliver them.
RAW_TABLES = {
    "job_transactions": RAW_JOBS,
    "workers": RAW_WORKERS,
    "platforms": PLATFORMS,
    "market_regions": REGIONS,
    "projects": PROJECTS,
    "calendar_days": CALENDAR,
}
