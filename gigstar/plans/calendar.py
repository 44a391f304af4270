"""Generate the calendar dimension from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.functions.dates import date_key

# Fixed-date holidays flagged in the calendar: (month, day).
HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date, holidays=HOLIDAYS) -> DataFrame:
    """One row per day from ``start`` to ``end`` with names, quarter and flags.

    Day and month names are full English names; Saturday and Sunday are
    weekend days.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    return calendar_from_dates(days, holidays)


def calendar_from_dates(days: DataFrame, holidays=HOLIDAYS) -> DataFrame:
    """Calendar rows for a column ``full_date`` of distinct days."""
    d = F.col("full_date")
    holiday = F.lit(False)
    for m, day in holidays:
        holiday = holiday | ((F.month(d) == m) & (F.dayofmonth(d) == day))
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.when(holiday, 1).otherwise(0).alias("is_holiday"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.CALENDAR.fields])


def calendar_for_jobs(jobs: DataFrame, holidays=HOLIDAYS) -> DataFrame:
    """The calendar of every whole year in which a job record has a valid work day.

    Years without jobs are left out, so one mistyped year adds one year only.
    The days are generated on the executors, one row per day.
    """
    from gigstar.functions.dates import parse_date_text

    years = jobs.select(F.year(parse_date_text("work_date")).alias("y")).filter("y is not null").distinct()
    days = years.select(F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)),
                                             F.make_date("y", F.lit(12), F.lit(31)))).alias("full_date"))
    return calendar_from_dates(days, holidays)
