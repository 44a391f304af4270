"""Quality reports and integrity checks over raw jobs and the cleaned star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.functions.text import is_padded
from gigstar.operators import constraints, profile
from gigstar.operators.quantiles import exact_quantiles_wide
from gigstar.plans.reports import Star
from gigstar.session import stage


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def _missing_measures(df: DataFrame):
    return sum(
        (F.count_if(F.col(c).isNull() | F.isnan(F.col(c))) for c in schemas.IMPUTED_MEASURES),
        F.lit(0),
    )


def cleaning_summary(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows before and after deduplication, and missing measure values at each step.

    ``missing_in_raw`` counts over all raw rows (repeats included) and
    ``values_filled`` over the kept records. The median fill leaves a value
    missing only in a column without any value, so ``still_missing`` is read
    off the same single pass over the kept records.
    """
    def missing(c: str):
        return F.count_if(F.col(c).isNull() | F.isnan(F.col(c)))

    before = raw.agg(F.count(F.lit(1)).alias("rows_before"), _missing_measures(raw).alias("missing_in_raw"))
    after = kept.agg(
        F.count(F.lit(1)).alias("rows_after"),
        _missing_measures(kept).alias("values_filled"),
        sum((F.when(F.count(F.nanvl(F.col(c), F.lit(None).cast("double"))) == 0, missing(c)).otherwise(0)
             for c in schemas.IMPUTED_MEASURES), F.lit(0)).alias("still_missing"),
    )
    out = _one(before).join(F.broadcast(_one(after)), "_one")
    return out.select(
        F.col("rows_before").cast("long").alias("rows_before"),
        F.col("rows_after").cast("long").alias("rows_after"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_removed"),
        F.col("missing_in_raw").cast("long").alias("missing_in_raw"),
        F.col("values_filled").cast("long").alias("values_filled"),
        F.col("still_missing").cast("long").alias("still_missing"),
    )


def unmapped_keys(fact: DataFrame) -> DataFrame:
    """``key_column, unmapped_count``: fact rows whose optional key found no dimension row."""
    cols = ["platform_id", "region_id", "project_id"]
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return counts.unpivot([], cols, "key_column", "unmapped_count")


def orphan_counts(star: Star) -> DataFrame:
    """Post-load integrity: fact rows with no worker, platform or date in the dimensions.

    The fact is first reduced to one row per key value with its row count, so
    the anti joins see key counts rather than fact rows; null worker or date
    keys are orphans, a null platform is not.
    """
    def orphans(col: str, dim: DataFrame, dim_col: str, small: bool, null_is_orphan: bool):
        per_key = star.fact.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        if not null_is_orphan:
            per_key = per_key.filter(F.col(col).isNotNull())
        keys = dim.select(F.col(dim_col).alias(col)).distinct()
        keys = F.broadcast(keys) if small else keys
        missing = per_key.join(keys, col, "left_anti")
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_count"))

    parts = [
        orphans("worker_id", star.workers, "worker_id", False, True).withColumn("check_name", F.lit("orphan_workers")),
        orphans("platform_id", star.platforms, "platform_id", True, False)
        .withColumn("check_name", F.lit("orphan_platforms")),
        orphans("date_id", star.calendar, "date_id", True, True).withColumn("check_name", F.lit("orphan_dates")),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = _one(counts.agg(F.sum("orphan_count").alias("_total")))
    return _one(counts).join(F.broadcast(total), "_one").select(
        "check_name", "orphan_count", (F.col("_total") == 0).alias("passed")
    )


def missing_workers(fact: DataFrame, workers: DataFrame) -> DataFrame:
    """Distinct worker ids of the fact that the dimension lacks.

    The ids are made distinct before the join, so a worker that holds a large
    share of the fact reaches it as one row.
    """
    ids = fact.select("worker_id").filter(F.col("worker_id").isNotNull()).distinct()
    return ids.join(workers.select("worker_id"), "worker_id", "left_anti")


def orphan_workers(fact: DataFrame, workers: DataFrame, sample: int = 5) -> DataFrame:
    """Distinct fact worker ids absent from the worker dimension: the first few and how many."""
    orphans = stage(missing_workers(fact, workers), "orphan-workers")
    total = _one(orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_count")))
    first = _one(orphans.orderBy("worker_id").limit(sample))
    return first.join(F.broadcast(total), "_one").select("worker_id", "orphan_count").orderBy("worker_id")


def foreign_key_violations(star: Star) -> DataFrame:
    """Fact rows whose non-null key is missing from its dimension, for all five keys."""
    return constraints.foreign_key_violations(star.fact, "job_id", {
        "worker_id": (star.workers, "worker_id", False),
        "platform_id": (star.platforms, "platform_id", True),
        "region_id": (star.regions, "region_id", True),
        "project_id": (star.projects, "project_id", True),
        "date_id": (star.calendar, "date_id", True),
    })


def unique_violations(star: Star) -> DataFrame:
    """Repeated primary and unique key values of the six star tables."""
    tables = star.tables()
    return constraints.unique_violations({
        spec.name: (tables[spec.name], (spec.primary_key, *spec.unique_keys)) for spec in schemas.STAR_SPECS
    })


def not_null_violations(star: Star) -> DataFrame:
    """Null counts in the required columns of the star."""
    tables = star.tables()
    return constraints.not_null_violations({
        spec.name: (tables[spec.name], spec.required) for spec in schemas.STAR_SPECS
    })


def check_violations(star: Star) -> DataFrame:
    """Fact and calendar rows breaking a value rule (null passes)."""
    return constraints.check_violations({
        "fact_job_earnings": (star.fact, schemas.FACT_SPEC, "job_id"),
        "dim_date": (star.calendar, schemas.DIM_DATE_SPEC, "date_id"),
    })


def enforce_constraints(star: Star) -> DataFrame:
    """The load gate: violations per constraint kind and one SUCCESS or FAILED verdict."""
    return constraints.constraint_report(
        foreign_key_violations(star), unique_violations(star), not_null_violations(star), check_violations(star)
    )


def flag_outliers(fact: DataFrame, column: str = "earnings_usd", k: float = 1.5,
                  key: str = "job_id") -> DataFrame:
    """Flag, without dropping, values more than k interquartile ranges outside the quartiles.

    Quartiles are exact (linear interpolation); ``is_outlier`` is null when
    the value is null.
    """
    q = exact_quantiles_wide(fact, [column], [0.25, 0.75], ["q1", "q3"])
    q1, q3 = F.col(f"{column}_q1"), F.col(f"{column}_q3")
    iqr = q3 - q1
    bounded = _one(fact.select(key, column)).join(F.broadcast(_one(q)), "_one", "left")
    v = F.col(column)
    flag = F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise((v < q1 - k * iqr) | (v > q3 + k * iqr))
    return bounded.select(key, column, flag.alias("is_outlier"))


def profile_distinct_values(raw: DataFrame, cleaned_kept: DataFrame) -> DataFrame:
    """Distinct platform and client region spellings before and after cleaning."""
    cols = ["platform", "client_region"]
    return profile.distinct_values(raw, cols, "raw").unionByName(
        profile.distinct_values(cleaned_kept, cols, "clean")
    )


def data_quality_report(raw: DataFrame, fact: DataFrame, workers: DataFrame,
                        quarantined: DataFrame) -> DataFrame:
    """One long table ``metric, subject, value`` consolidating the quality checks."""
    dup = profile.profile_duplicates(raw, ["job_id"]).unpivot(
        [], ["total_rows", "distinct_keys", "duplicate_rows"], "metric", "value"
    ).select("metric", F.lit("job_id").alias("subject"), "value")
    missing = profile.profile_missing(raw).select(
        F.lit("missing").alias("metric"), F.col("column_name").alias("subject"), F.col("missing_count").alias("value")
    )
    padded = raw.agg(F.count_if(is_padded("job_category")).alias("value")).select(F.lit("padded").alias("metric"), F.lit("job_category").alias("subject"), "value")
    unmapped = unmapped_keys(fact).select(
        F.lit("unmapped").alias("metric"), F.col("key_column").alias("subject"), F.col("unmapped_count").alias("value")
    )
    orphan = missing_workers(fact, workers).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("orphan_workers").alias("metric"), F.lit("worker_id").alias("subject"), "value"
    )
    reasons = raw.sparkSession.createDataFrame([("null_worker_id",), ("invalid_work_date",)], "subject string")
    q = quarantined.groupBy(F.col("reason").alias("subject")).agg(F.count(F.lit(1)).alias("value"))
    quarantine = F.broadcast(reasons).join(q, "subject", "left").select(
        F.lit("quarantined").alias("metric"), "subject", F.coalesce("value", F.lit(0)).alias("value")
    )
    out = dup
    for part in (missing, padded, unmapped, orphan, quarantine):
        out = out.unionByName(part)
    return out.select("metric", "subject", F.col("value").cast("long").alias("value"))



def late_arrivals(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per arrival month: records received, those with a valid work day, and those late.

    A record is late when it arrives more than ``late_after_days`` days after
    its work day (UTC dates). ``max_lag_days`` is the largest lag among dated
    records. Late records matter for incremental loads: they change months
    that were already reported.
    """
    from gigstar.functions.dates import parse_date_text

    lag = F.datediff(F.to_date("ingested_at"), parse_date_text("work_date"))
    return (
        raw.groupBy(F.date_format("ingested_at", "yyyy-MM").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count(lag).cast("long").alias("dated_records"),
            F.count_if(lag > late_after_days).cast("long").alias("late_records"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
        .orderBy("arrival_month")
    )
