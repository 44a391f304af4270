"""How many workers are active over any period, and how long workers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigstar.functions.dates import key_to_day
from gigstar.plans.reports import Star

#: Size of a monthly summary, as a power of two: 64 KB at most, with a standard error of half a percent.
SUMMARY_SIZE = 16


def monthly_worker_summaries(star: Star) -> DataFrame:
    """Per calendar month with jobs a sketch of its distinct workers, of limited size however many there are."""
    known = star.fact.join(F.broadcast(star.calendar.select("date_id")), "date_id", "left_semi")
    # Sketches skip empty texts, so every id gets a mark in front.
    marked = known.select(F.trunc(key_to_day("date_id"), "month").alias("month"), F.concat(F.lit("="), "worker_id").alias("worker"))
    return marked.groupBy("month").agg(F.hll_sketch_agg("worker", SUMMARY_SIZE).alias("workers"))


def active_workers_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct active workers of every run of months, from the monthly summaries alone.

    There is a row for each first and last month within the summaries' span,
    0 for periods without jobs. Months merge exactly as if their workers had
    been summarized together, so a long period is no less exact than a month.
    """
    span = summaries.agg(F.min("month").alias("since"), F.max("month").alias("until")).filter("since is not null")
    month = F.expr("interval 1 month")
    periods = span.select("until", F.explode(F.sequence("since", "until", month)).alias("first_month"))
    periods = periods.select("first_month", F.explode(F.sequence("first_month", "until", month)).alias("last_month"))
    months = periods.withColumn("month", F.explode(F.sequence("first_month", "last_month", month)))
    merged = months.join(summaries, "month", "left").groupBy("first_month", "last_month").agg(F.hll_union_agg("workers").alias("workers"))
    return merged.select("first_month", "last_month", F.coalesce(F.hll_sketch_estimate("workers"), F.lit(0)).cast("long").alias("active_workers"))


def worker_survival(star: Star, away_days: int = 90) -> DataFrame:
    """Kaplan-Meier estimate of how long workers stay, per experience level.

    A stay runs from a worker's first to last day with a job. Workers whose
    last day is more than ``away_days`` before the fact's last day have left;
    the others are still active and count as at risk only for as long as they
    have stayed. There is a row for each level and length at which a worker
    left. A worker with two levels counts under each.
    """
    stays = star.fact.groupBy("worker_id").agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
    end = star.fact.agg(F.max("date_id").alias("end"))
    first, last = key_to_day("first"), key_to_day("last")
    levels = star.workers.select("worker_id", "experience_level").distinct()
    known = stays.join(levels, "worker_id").withColumn("one", F.lit(1)).join(F.broadcast(end.withColumn("one", F.lit(1))), "one")
    days = known.select("experience_level", F.date_diff(last, first).cast("long").alias("stay_days"),
                        (F.date_diff(key_to_day("end"), last) > away_days).cast("long").alias("left"))
    counts = days.groupBy("experience_level", "stay_days").agg(F.count(F.lit(1)).alias("workers"), F.sum("left").alias("workers_left"))
    # From here on there is at most one row per level and day of the fact's span.
    longest_first = Window.partitionBy("experience_level").orderBy(F.desc("stay_days"))
    steps = counts.withColumn("workers_at_risk", F.sum("workers").over(longest_first)).filter("workers_left > 0")
    shortest_first = Window.partitionBy("experience_level").orderBy("stay_days").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - F.col("workers_left") / F.col("workers_at_risk")).over(shortest_first)
    return steps.select("experience_level", "stay_days", "workers_at_risk", "workers_left", survival.alias("survival"))
