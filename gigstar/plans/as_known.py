"""The monthly report as it stood at each past month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigstar.functions.dates import date_key, parse_date_text, utc_day
from gigstar.functions.numeric import SUM_DECIMAL, nan_to_null
from gigstar.operators.dedup import keep_first
from gigstar.operators.quantiles import exact_quantiles
from gigstar.session import stage
from gigstar.sources.tables import RawTables

MONTH = ["year", "month_number"]


def reports_as_known(raw: RawTables) -> DataFrame:
    """Per month end and calendar month: jobs, earnings and active workers by the records received until then.

    A job counts from the month in which its first record arrived, and later
    records never change it. So the jobs are totalled once per arrival month
    and calendar month, and every month end adds up the totals of the months
    before it. Only the median that fills in missing earnings differs between
    month ends; it is found for all of them at once, from the counts of each
    value per arrival month.
    """
    arrived = F.last_day(utc_day("ingested_at"))
    ends = [r[0] for r in raw.jobs.select(arrived).distinct().orderBy(F.lit(1)).collect()]  # one value per month
    if not ends:
        ends = [None]

    def since(column: str) -> Column:
        """Each month end from the given one on."""
        return F.explode(F.filter(F.array(*[F.lit(e).cast("date") for e in ends]), lambda e: e >= F.col(column))).alias("known_on")

    first = keep_first(raw.jobs.select("job_id", "load_seq", "worker_id", "work_date", nan_to_null("earnings_usd").alias("earned"), arrived.alias("arrived")), ["job_id"], ["load_seq"])
    jobs = stage(first.select("worker_id", date_key(parse_date_text("work_date")).alias("date_id"), "earned", "arrived"), "first-arrivals")

    counts = jobs.filter("earned is not null").groupBy("arrived", "earned").agg(F.count(F.lit(1)).alias("jobs"))
    counts = stage(counts.select(since("arrived"), "earned", "jobs").groupBy("known_on", "earned").agg(F.sum("jobs").alias("jobs")), "earnings-by-month-end")
    medians = exact_quantiles(counts, "earned", [0.5], ["known_on"], weight_col="jobs").select("known_on", F.col("value").alias("median"))

    dated = jobs.filter("worker_id is not null").join(F.broadcast(raw.calendar.select("date_id", *MONTH)), "date_id")
    totals = dated.groupBy("arrived", *MONTH).agg(
        F.count(F.lit(1)).alias("jobs"), F.count("earned").alias("known"), F.coalesce(F.sum(F.col("earned").cast(SUM_DECIMAL)), F.lit(0)).alias("sum"))
    totals = totals.select(since("arrived"), *MONTH, "jobs", "known", "sum").groupBy("known_on", *MONTH).agg(*[F.sum(c).alias(c) for c in ("jobs", "known", "sum")])
    active = dated.groupBy("worker_id", *MONTH).agg(F.min("arrived").alias("arrived")).groupBy("arrived", *MONTH).agg(F.count(F.lit(1)).alias("workers"))
    active = active.select(since("arrived"), *MONTH, "workers").groupBy("known_on", *MONTH).agg(F.sum("workers").alias("active_workers"))

    joined = totals.join(active, ["known_on", *MONTH]).join(medians, "known_on", "left")
    filled = F.col("sum") + F.coalesce(F.col("median").cast(SUM_DECIMAL), F.lit(0)) * (F.col("jobs") - F.col("known"))
    n = F.when(F.col("median").isNull(), F.col("known")).otherwise(F.col("jobs"))
    total = F.when(n > 0, filled.cast("double"))
    return joined.select("known_on", *MONTH, F.col("jobs").alias("total_jobs"), total.alias("total_earnings"),
                         F.try_divide(total, n.cast("double")).alias("avg_earnings"), "active_workers")
