"""Earnings reports over the star: the five warehouse views and the report queries.

Every report aggregates the fact first and joins the (small) dimension
afterwards wherever the grouping allows it, so the large table is only ever
partially aggregated on the map side and never shuffled whole. Money sums are
exact decimals (see ``gigstar.functions.numeric``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.functions.numeric import SUM_DECIMAL, exact_avg, exact_sum
from gigstar.operators.quantiles import exact_quantiles
from gigstar.session import stage


@dataclass(frozen=True)
class Star:
    """The cleaned star: the fact and its five dimensions."""

    fact: DataFrame
    workers: DataFrame
    platforms: DataFrame
    regions: DataFrame
    projects: DataFrame
    calendar: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_worker": self.workers,
            "dim_platform": self.platforms,
            "dim_region": self.regions,
            "dim_project": self.projects,
            "dim_date": self.calendar,
            "fact_job_earnings": self.fact,
        }


def _dec_sum(c: str):
    return F.sum(F.col(c).cast(SUM_DECIMAL))


def _from_parts(s: str, n: str):
    return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))


# --- the five views -----------------------------------------------------------

def job_earnings_detailed(star: Star) -> DataFrame:
    """Each fact row with its date, worker, platform, region and project attributes.

    All joins keep unmatched fact rows; dimension ids come from the dimension
    side, so they are null when unmatched. The fixed lookup tables are
    broadcast; the worker dimension grows with the data, so Spark broadcasts
    it only if its size allows, else it is joined by shuffle with adaptive
    skew splitting for a hot worker. Nothing is written.
    """
    f = star.fact.alias("f")
    d = F.broadcast(star.calendar.select("date_id", "full_date", "year", "quarter", "month_name",
                                         "day_of_week", "is_weekend")).alias("d")
    w = star.workers.alias("w")
    p = F.broadcast(star.platforms).alias("p")
    r = F.broadcast(star.regions).alias("r")
    j = F.broadcast(star.projects).alias("j")
    out = (
        f.join(d, F.col("f.date_id") == F.col("d.date_id"), "left")
        .join(w, F.col("f.worker_id") == F.col("w.worker_id"), "left")
        .join(p, F.col("f.platform_id") == F.col("p.platform_id"), "left")
        .join(r, F.col("f.region_id") == F.col("r.region_id"), "left")
        .join(j, F.col("f.project_id") == F.col("j.project_id"), "left")
    )
    return out.select(
        "f.job_id", "f.date_id", "d.full_date", "d.year", "d.quarter", "d.month_name", "d.day_of_week",
        "d.is_weekend", "w.worker_id", "w.experience_level", "w.primary_skill", "p.platform_id",
        "p.platform_name", F.col("p.category").alias("platform_category"), "p.payment_cycle",
        "r.region_id", "r.region", "r.cost_of_living_index", "j.project_id", "j.project_type",
        "j.job_category", "f.earnings_usd", "f.job_completed", "f.job_duration_days", "f.hourly_rate",
        "f.job_success_rate", "f.client_rating", "f.rehire_rate", "f.marketing_spend", "f.is_gap_day",
    )


def _platform_parts(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("platform_id").isNotNull()).groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        _dec_sum("earnings_usd").alias("_s_earn"), F.count("earnings_usd").alias("_n_earn"),
        _dec_sum("hourly_rate").alias("_s_rate"), F.count("hourly_rate").alias("_n_rate"),
        _dec_sum("client_rating").alias("_s_rating"), F.count("client_rating").alias("_n_rating"),
        _dec_sum("job_success_rate").alias("_s_succ"), F.count("job_success_rate").alias("_n_succ"),
        F.sum("job_completed").alias("total_completed_jobs"),
    )


def platform_summary(star: Star) -> DataFrame:
    """Per platform with jobs: counts, earnings, average rate, rating, success and completions."""
    return platform_summary_of(_platform_parts(star.fact), star.platforms)


def platform_summary_of(parts: DataFrame, platforms: DataFrame) -> DataFrame:
    """The platform summary from sums per ``platform_id``."""
    return parts.join(F.broadcast(platforms), "platform_id").select(
        "platform_name",
        F.col("total_jobs").cast("long").alias("total_jobs"),
        F.col("_s_earn").cast("double").alias("total_earnings"),
        _from_parts("_s_earn", "_n_earn").alias("avg_earnings"),
        _from_parts("_s_rate", "_n_rate").alias("avg_hourly_rate"),
        _from_parts("_s_rating", "_n_rating").alias("avg_client_rating"),
        _from_parts("_s_succ", "_n_succ").alias("avg_success_rate"),
        F.col("total_completed_jobs").cast("long").alias("total_completed_jobs"),
    )


def _worker_parts(fact: DataFrame) -> DataFrame:
    """Per-worker partial sums; the hot worker is combined map-side before the shuffle."""
    return fact.filter(F.col("worker_id").isNotNull()).groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        _dec_sum("earnings_usd").alias("_s_earn"), F.count("earnings_usd").alias("_n_earn"),
        _dec_sum("hourly_rate").alias("_s_rate"), F.count("hourly_rate").alias("_n_rate"),
        _dec_sum("client_rating").alias("_s_rating"), F.count("client_rating").alias("_n_rating"),
        _dec_sum("job_success_rate").alias("_s_succ"), F.count("job_success_rate").alias("_n_succ"),
        _dec_sum("rehire_rate").alias("_s_rehire"), F.count("rehire_rate").alias("_n_rehire"),
        F.sum("job_completed").alias("_completed"),
        F.sum("is_gap_day").alias("_gaps"),
    )


def worker_performance(star: Star) -> DataFrame:
    """Per worker profile with jobs: counts, earnings, averages, completions and gap-day rows."""
    return worker_performance_of(_worker_parts(star.fact), star.workers)


def worker_performance_of(parts: DataFrame, workers: DataFrame) -> DataFrame:
    """Worker performance from sums per ``worker_id``."""
    return parts.join(workers, "worker_id").select(
        "worker_id", "experience_level", "primary_skill",
        F.col("total_jobs").cast("long").alias("total_jobs"),
        F.col("_s_earn").cast("double").alias("total_earnings"),
        _from_parts("_s_earn", "_n_earn").alias("avg_earnings_per_job"),
        _from_parts("_s_rate", "_n_rate").alias("avg_hourly_rate"),
        _from_parts("_s_rating", "_n_rating").alias("avg_client_rating"),
        _from_parts("_s_succ", "_n_succ").alias("avg_success_rate"),
        F.col("_completed").cast("long").alias("total_completed"),
        F.col("_gaps").cast("long").alias("gap_days_count"),
    )


def regional_analysis(star: Star) -> DataFrame:
    """Per client region with jobs: counts, earnings, averages and earnings over cost of living."""
    parts = star.fact.filter(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        _dec_sum("earnings_usd").alias("_s_earn"), F.count("earnings_usd").alias("_n_earn"),
        _dec_sum("hourly_rate").alias("_s_rate"), F.count("hourly_rate").alias("_n_rate"),
        _dec_sum("client_rating").alias("_s_rating"), F.count("client_rating").alias("_n_rating"),
    )
    return regional_analysis_of(parts, star.regions)


def regional_analysis_of(parts: DataFrame, regions: DataFrame) -> DataFrame:
    """The regional analysis from sums per ``region_id``."""
    avg = _from_parts("_s_earn", "_n_earn")
    idx = F.col("cost_of_living_index")
    return parts.join(F.broadcast(regions), "region_id").select(
        "region", "cost_of_living_index",
        F.col("total_jobs").cast("long").alias("total_jobs"),
        F.col("_s_earn").cast("double").alias("total_earnings"),
        avg.alias("avg_earnings"),
        _from_parts("_s_rate", "_n_rate").alias("avg_hourly_rate"),
        _from_parts("_s_rating", "_n_rating").alias("avg_client_rating"),
        F.when(idx != 0, avg / idx).alias("earnings_vs_col_ratio"),
    )


def monthly_trends(star: Star) -> DataFrame:
    """Per calendar month with jobs, in calendar order; active workers counted exactly."""
    cal = F.broadcast(star.calendar.select("date_id", "year", "month_number", "month_name"))
    joined = star.fact.join(cal, "date_id")
    return (
        joined.groupBy("year", "month_number", "month_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_jobs"),
            exact_sum("earnings_usd").alias("total_earnings"),
            exact_avg("earnings_usd").alias("avg_earnings"),
            F.sum("job_completed").cast("long").alias("total_completed"),
            F.count_distinct("worker_id").cast("long").alias("active_workers"),
        )
        .orderBy("year", "month_number")
    )


# --- report queries -------------------------------------------------------------

def platform_comparison(star: Star) -> DataFrame:
    """Platforms by job count, average earnings and rating, highest average first."""
    parts = _platform_parts(star.fact).join(F.broadcast(star.platforms), "platform_id")
    return parts.select(
        "platform_name",
        F.col("total_jobs").cast("long").alias("job_count"),
        _from_parts("_s_earn", "_n_earn").alias("avg_earnings"),
        _from_parts("_s_rating", "_n_rating").alias("avg_rating"),
    ).orderBy(F.col("avg_earnings").desc_nulls_last(), F.col("platform_name").asc())


def avg_earnings_by_platform(star: Star) -> DataFrame:
    """Mean earnings per platform name, highest first."""
    return platform_comparison(star).select("platform_name", "avg_earnings").orderBy(
        F.col("avg_earnings").desc_nulls_last(), F.col("platform_name").asc()
    )


def platform_yearly_earnings(star: Star) -> DataFrame:
    """Total earnings per platform and calendar year, ordered by platform and year."""
    cal = F.broadcast(star.calendar.select("date_id", "year"))
    plat = F.broadcast(star.platforms.select("platform_id", "platform_name"))
    return (
        star.fact.join(cal, "date_id").join(plat, "platform_id")
        .groupBy("platform_name", "year")
        .agg(exact_sum("earnings_usd").alias("total_earnings"))
        .orderBy("platform_name", "year")
    )


def platform_yoy_growth(star: Star) -> DataFrame:
    """Yearly platform earnings with growth over the previous calendar year (only year - 1)."""
    from pyspark.sql import Window

    by_year = Window.partitionBy("platform_name").orderBy("year")
    last_year = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("total_earnings").over(by_year))
    out = platform_yearly_earnings(star).withColumn("prev_year_earnings", last_year)
    growth = F.when(
        F.col("prev_year_earnings") != 0,
        (F.col("total_earnings") - F.col("prev_year_earnings")) / F.col("prev_year_earnings"),
    )
    return out.select(
        "platform_name", "year", "total_earnings", "prev_year_earnings", growth.alias("yoy_growth")
    ).orderBy("platform_name", "year")


def worker_retention(star: Star) -> DataFrame:
    """Per experience level: distinct workers with jobs, mean rehire rate and rating over job rows.

    Per-worker partial sums are joined to the profiles, so a worker with two
    profiles contributes its job rows under each, as a row-level join would.
    """
    joined = _worker_parts(star.fact).join(star.workers, "worker_id")
    return joined.groupBy("experience_level").agg(
        F.count_distinct("worker_id").cast("long").alias("worker_count"),
        F.try_divide(F.sum("_s_rehire").cast("double"), F.sum("_n_rehire").cast("double")).alias("avg_rehire_rate"),
        F.try_divide(F.sum("_s_rating").cast("double"), F.sum("_n_rating").cast("double")).alias("avg_client_rating"),
    )


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Jobs and earnings on weekend days against weekdays."""
    cal = F.broadcast(star.calendar.select("date_id", "is_weekend"))
    return (
        star.fact.join(cal, "date_id")
        .groupBy("is_weekend")
        .agg(
            F.count(F.lit(1)).cast("long").alias("job_count"),
            exact_avg("earnings_usd").alias("avg_earnings"),
            exact_sum("earnings_usd").alias("total_earnings"),
        )
        .select(
            "is_weekend",
            F.when(F.col("is_weekend") == 1, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
            "job_count", "avg_earnings", "total_earnings",
        )
        .orderBy("is_weekend")
    )


def region_earnings_vs_cost(star: Star) -> DataFrame:
    """Per region with jobs: mean earnings beside the region's cost-of-living index."""
    return regional_analysis(star).select("region", "avg_earnings", "cost_of_living_index")


def top_workers(star: Star, k: int = 10) -> DataFrame:
    """The k worker profiles with the highest total earnings (a top-k, not a full sort)."""
    joined = _worker_parts(star.fact).join(star.workers, "worker_id")
    return joined.select(
        "worker_id", "experience_level", "primary_skill", F.col("_s_earn").cast("double").alias("total_earnings")
    ).orderBy(
        F.col("total_earnings").desc_nulls_last(), F.col("worker_id").asc_nulls_first(),
        F.col("experience_level").asc_nulls_first(), F.col("primary_skill").asc_nulls_first(),
    ).limit(k)


def top_workers_with_rate(star: Star, k: int = 10) -> DataFrame:
    """The k highest-earning rows of worker performance, with average hourly rate."""
    return worker_performance(star).orderBy(
        F.col("total_earnings").desc_nulls_last(), F.col("worker_id").asc_nulls_first(),
        F.col("experience_level").asc_nulls_first(), F.col("primary_skill").asc_nulls_first(),
    ).limit(k).select("worker_id", "experience_level", "total_earnings", "avg_hourly_rate")


def platform_ranking(star: Star) -> DataFrame:
    """Platform summary rows by average earnings, highest first (nulls last)."""
    return platform_summary(star).select(
        "platform_name", "total_jobs", "avg_earnings", "avg_client_rating"
    ).orderBy(F.col("avg_earnings").desc_nulls_last(), F.col("platform_name").asc())


def monthly_report(star: Star) -> DataFrame:
    """Monthly earnings and active workers, in calendar order."""
    return monthly_trends(star).orderBy("year", "month_number").select(
        "year", "month_name", "total_earnings", "active_workers"
    )


def region_ranking(star: Star) -> DataFrame:
    """Regions by average earnings over cost of living, highest first (nulls last)."""
    return regional_analysis(star).select(
        "region", "avg_earnings", "cost_of_living_index", "earnings_vs_col_ratio"
    ).orderBy(F.col("earnings_vs_col_ratio").desc_nulls_last(), F.col("region").asc())


def high_performers(star: Star, skill: str = "Web Development", min_success: float = 80.0) -> DataFrame:
    """Worker profiles with an exact primary skill and mean success rate above a threshold."""
    return worker_performance(star).filter(
        (F.col("primary_skill") == F.lit(skill)) & (F.col("avg_success_rate") > F.lit(min_success))
    ).orderBy(
        F.col("total_earnings").desc_nulls_last(), F.col("worker_id").asc(),
        F.col("experience_level").asc_nulls_first(),
    )


def preview_rows(df: DataFrame, order_by: str = "job_id", n: int = 5) -> DataFrame:
    """The first n rows in key order (a distributed top-n)."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def marketing_effectiveness(star: Star) -> DataFrame:
    """Per platform: earnings per unit of marketing spend over jobs recording both."""
    both = star.fact.filter(F.col("earnings_usd").isNotNull() & F.col("marketing_spend").isNotNull())
    parts = both.filter(F.col("platform_id").isNotNull()).groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("jobs_with_spend"),
        _dec_sum("earnings_usd").alias("_s_earn"),
        _dec_sum("marketing_spend").alias("_s_spend"),
    ).join(F.broadcast(star.platforms), "platform_id")
    spend = F.col("_s_spend").cast("double")
    return parts.select(
        "platform_name",
        F.col("jobs_with_spend").cast("long").alias("jobs_with_spend"),
        F.col("_s_earn").cast("double").alias("total_earnings"),
        spend.alias("total_marketing_spend"),
        F.when(spend != 0, F.col("_s_earn").cast("double") / spend).alias("earnings_per_spend"),
    )


def seasonal_trends(star: Star) -> DataFrame:
    """Jobs and earnings by year and quarter, in order."""
    cal = F.broadcast(star.calendar.select("date_id", "year", "quarter"))
    return (
        star.fact.join(cal, "date_id")
        .groupBy("year", "quarter")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_jobs"),
            exact_sum("earnings_usd").alias("total_earnings"),
            exact_avg("earnings_usd").alias("avg_earnings"),
        )
        .orderBy("year", "quarter")
    )


def experience_earnings(star: Star) -> DataFrame:
    """Mean and exact median job earnings by worker experience level.

    Jobs are counted per worker and amount before the join to the profiles,
    so a worker with very many jobs sends few rows. The counts per level and
    amount are written once; mean and median both follow from them.
    """
    amounts = star.fact.filter(F.col("worker_id").isNotNull()).groupBy("worker_id", "earnings_usd").agg(F.count(F.lit(1)).alias("jobs"))
    joined = amounts.join(star.workers.select("worker_id", "experience_level"), "worker_id")
    counts = stage(joined.groupBy("experience_level", "earnings_usd").agg(F.sum("jobs").alias("jobs")), "earnings-by-experience")
    known = F.when(F.col("earnings_usd").isNotNull(), F.col("jobs"))
    stats = counts.groupBy("experience_level").agg(
        F.sum("jobs").cast("long").alias("job_count"),
        F.try_divide(F.sum(F.col("earnings_usd").cast(SUM_DECIMAL) * F.col("jobs")).cast("double"), F.sum(known).cast("double")).alias("avg_earnings"),
    )
    med = exact_quantiles(counts, "earnings_usd", [0.5], ["experience_level"], broadcast_targets=False, weight_col="jobs")
    med = med.select(F.col("experience_level").alias("_lvl"), F.col("value").alias("median_earnings"))
    return stats.join(med, stats["experience_level"].eqNullSafe(med["_lvl"]), "left").select(
        "experience_level", "job_count", "avg_earnings", "median_earnings"
    )


def worker_monthly_earnings(star: Star) -> DataFrame:
    """Per worker and calendar month with jobs: jobs, earnings and change on the previous month.

    The fact is reduced to one row per (worker, month) before the window, so
    a worker's window holds at most one row per month however many jobs it
    has. ``prev_month_earnings`` is null when the worker had no job in the
    month before; ``earnings_change`` is the difference.
    """
    from pyspark.sql import Window

    monthly = (
        star.fact.filter(F.col("worker_id").isNotNull())
        .withColumn("month", F.floor(F.col("date_id") / 100).cast("int"))
        .groupBy("worker_id", "month")
        .agg(F.count(F.lit(1)).cast("long").alias("total_jobs"), exact_sum("earnings_usd").alias("total_earnings"))
    )
    w = Window.partitionBy("worker_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_earnings").over(w)
    is_previous = (F.floor(prev_month / 100) * 12 + prev_month % 100 + 1) == (
        F.floor(F.col("month") / 100) * 12 + F.col("month") % 100
    )
    out = monthly.select(
        "worker_id",
        F.floor(F.col("month") / 100).cast("int").alias("year"),
        (F.col("month") % 100).cast("int").alias("month_number"),
        "total_jobs",
        "total_earnings",
        F.when(is_previous, prev_total).alias("prev_month_earnings"),
    )
    return out.withColumn("earnings_change", F.col("total_earnings") - F.col("prev_month_earnings"))


def platform_share_by_region(star: Star) -> DataFrame:
    """Each platform's share of jobs and earnings within each client region.

    The fact is reduced to one row per (region, platform) first; the region
    totals are then a window over that small table. Shares are null when the
    region total is 0 or missing. Fact rows without a region or platform key
    are left out.
    """
    from pyspark.sql import Window

    parts = (
        star.fact.filter(F.col("region_id").isNotNull() & F.col("platform_id").isNotNull())
        .groupBy("region_id", "platform_id")
        .agg(F.count(F.lit(1)).alias("jobs"), _dec_sum("earnings_usd").alias("_s_earn"))
        .join(F.broadcast(star.regions.select("region_id", "region")), "region_id")
        .join(F.broadcast(star.platforms.select("platform_id", "platform_name")), "platform_id")
    )
    region = Window.partitionBy("region_id")
    region_jobs = F.sum("jobs").over(region)
    region_earn = F.sum("_s_earn").over(region).cast("double")
    earn = F.col("_s_earn").cast("double")
    return parts.select(
        "region", "platform_name",
        F.col("jobs").cast("long").alias("jobs"),
        earn.alias("total_earnings"),
        (F.col("jobs") / region_jobs).alias("job_share"),
        F.when(region_earn != 0, earn / region_earn).alias("earnings_share"),
    )


def worker_churn(star: Star) -> DataFrame:
    """Per platform and calendar month: active workers, those active again next month, and churn.

    A worker is active on a platform in a month with at least one job there.
    ``retained_workers`` counts those with a job on the same platform in the
    following calendar month; for the last month of the data nothing can be
    known yet, so ``retained_workers``, ``churned_workers`` and ``churn_rate``
    are null there. The fact is first reduced to distinct (platform, worker,
    month) triples, written once because the self-join and the last month
    both read them; the self-join sees one row per active worker and month.
    """
    month_index = F.floor(F.col("month") / 100) * 12 + F.col("month") % 100
    active = stage(
        star.fact.filter(F.col("platform_id").isNotNull() & F.col("worker_id").isNotNull())
        .select("platform_id", "worker_id", F.floor(F.col("date_id") / 100).cast("int").alias("month"))
        .distinct()
        .withColumn("_m", month_index.cast("int")),
        "active-workers",
    )
    last = active.agg(F.max("_m").alias("_last"))
    nxt = active.select("platform_id", "worker_id", (F.col("_m") - 1).alias("_m"), F.lit(1).alias("_back"))
    flagged = active.join(nxt, ["platform_id", "worker_id", "_m"], "left")
    per_month = flagged.groupBy("platform_id", "month", "_m").agg(
        F.count(F.lit(1)).cast("long").alias("active_workers"),
        F.count("_back").cast("long").alias("_retained"),
    )
    known = F.col("_m") < F.col("_last")
    out = (
        per_month.withColumn("_one", F.lit(1))
        .join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one")
        .join(F.broadcast(star.platforms.select("platform_id", "platform_name")), "platform_id")
    )
    retained = F.when(known, F.col("_retained"))
    return out.select(
        "platform_name",
        F.floor(F.col("month") / 100).cast("int").alias("year"),
        (F.col("month") % 100).cast("int").alias("month_number"),
        "active_workers",
        retained.alias("retained_workers"),
        (F.col("active_workers") - retained).alias("churned_workers"),
        ((F.col("active_workers") - retained) / F.col("active_workers")).alias("churn_rate"),
    ).orderBy("platform_name", "year", "month_number")


def worker_income_gaps(star: Star) -> DataFrame:
    """Per worker, the stretches of calendar days without income between paid days.

    A paid day has at least one job that is no gap day. The fact is reduced to
    distinct (worker, day) pairs before the window, so a worker's window holds
    at most one row per calendar day however many jobs it has.
    """
    from pyspark.sql import Window

    days = (
        star.fact.filter((F.col("is_gap_day") == 0) & F.col("worker_id").isNotNull())
        .select("worker_id", "date_id").distinct()
        .select("worker_id", F.expr("make_date(date_id div 10000, date_id div 100 % 100, date_id % 100)").alias("day"))
    )
    previous = F.lag("day").over(Window.partitionBy("worker_id").orderBy("day"))
    spaced = days.withColumn("_start", F.date_add(previous, 1)).withColumn("_gap", F.datediff("day", "_start"))
    # The longest gap, and of equal ones the earliest.
    longest = F.max(F.when(F.col("_gap") > 0, F.struct("_gap", -F.unix_date("_start"), "_start")))
    return spaced.groupBy("worker_id").agg(
        F.min("day").alias("first_income_day"),
        F.max("day").alias("last_income_day"),
        F.count(F.lit(1)).alias("income_days"),
        F.count_if(F.col("_gap") > 0).alias("gap_count"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("long").alias("gap_days"),
        longest.alias("_longest"),
    ).select(
        "worker_id", "first_income_day", "last_income_day", "income_days", "gap_count", "gap_days",
        F.coalesce("_longest._gap", F.lit(0)).cast("long").alias("longest_gap_days"),
        F.col("_longest._start").alias("longest_gap_start"),
    )


def client_region_mix_by_worker(star: Star) -> DataFrame:
    """Each worker's jobs per client region, with the region's share and the worker's largest share.

    Jobs without a known region are left out. The windows run over one row per
    worker and region, of which a worker has only as many as there are regions.
    """
    from pyspark.sql import Window

    counts = star.fact.filter(F.col("region_id").isNotNull()).groupBy("worker_id", "region_id").agg(
        F.count(F.lit(1)).alias("job_count"))
    worker = Window.partitionBy("worker_id")
    share = F.col("job_count") / F.sum("job_count").over(worker)
    return (
        counts.withColumn("job_share", share)
        .withColumn("top_share", F.max("job_share").over(worker))
        .join(F.broadcast(star.regions.select("region_id", "region")), "region_id")
        .select("worker_id", "region_id", "region", "job_count", "job_share", "top_share")
    )
