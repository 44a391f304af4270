"""Predict what a job will earn from what is known when it is agreed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.functions.dates import parse_date_text
from gigstar.functions.text import case_key
from gigstar.plans import fact as factplan
from gigstar.session import stage
from gigstar.sources.tables import RawTables

# From the most specific group of jobs to the most general.
GROUPS = (
    ("project_id", "platform_id", "level", "rate_band"),
    ("project_id", "level", "rate_band"),
    ("project_id", "rate_band"),
    ("project_id",),
)


def agreed_terms(raw: RawTables, kept: DataFrame) -> DataFrame:
    """Dated jobs with recorded earnings: project, platform, worker level and band of the hourly rate.

    Unknown terms are groups of their own (-1 or empty text), so a job with
    an unseen worker or name is still comparable with others like it. Bands
    double in width: under 2, under 4, and so on up to 1024 dollars an hour.
    """
    jobs = kept.withColumn("work_day", parse_date_text("work_date")).filter(
        "worker_id is not null and work_day is not null and earnings_usd is not null")
    levels = raw.workers.groupBy("worker_id").agg(F.min(case_key("experience_level")).alias("level"))
    keyed = factplan.with_dimension_keys(jobs, raw.platforms, raw.regions, raw.projects).join(levels, "worker_id", "left")
    rate = F.when(F.col("hourly_rate") >= 0, F.least(F.floor(F.log2(F.col("hourly_rate") + 1)), F.lit(10)))
    return keyed.select(
        "job_id", "work_day", "earnings_usd", F.coalesce("level", F.lit("")).alias("level"),
        F.coalesce("project_id", F.lit(-1)).alias("project_id"),
        F.coalesce("platform_id", F.lit(-1)).alias("platform_id"),
        F.coalesce(rate.cast("int"), F.lit(-1)).alias("rate_band"),
    )


def predict_later_jobs(raw: RawTables, kept: DataFrame, cutoff: str, min_jobs: int = 200) -> DataFrame:
    """``job_id, actual_earnings, predicted_earnings`` of the jobs from ``cutoff`` on.

    The prediction is the median earnings (within 0.01 % of rank) of earlier
    jobs on the same terms; groups of fewer than ``min_jobs`` earlier jobs say
    too little and give way to the next more general one, in the end to all
    earlier jobs. Without any earlier job the prediction is 0.
    """
    jobs = stage(agreed_terms(raw, kept), "agreed-terms")
    earlier = jobs.filter(F.col("work_day") < F.lit(cutoff).cast("date"))
    later = jobs.filter(F.col("work_day") >= F.lit(cutoff).cast("date"))
    median = F.percentile_approx("earnings_usd", 0.5, 10_000)
    for i, terms in enumerate(GROUPS):
        learned = earlier.groupBy(*terms).agg(median.alias(f"_m{i}"), F.count(F.lit(1)).alias("_n"))
        later = later.join(learned.filter(F.col("_n") >= min_jobs).drop("_n"), list(terms), "left")
    overall = earlier.agg(median.alias("_all"))
    predicted = F.coalesce(*[f"_m{i}" for i in range(len(GROUPS))], "_all", F.lit(0.0))
    return later.join(F.broadcast(overall)).select(
        "job_id", F.col("earnings_usd").alias("actual_earnings"), predicted.alias("predicted_earnings"))
