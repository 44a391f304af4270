"""Reports on the hand-made star: joins keep or drop rows as each report defines."""

from __future__ import annotations

import pytest

from gigstar.plans import fact as factplan
from gigstar.plans import quality, reports
from gigstar.plans.reports import Star
from tests.edge_rows import edge_tables


@pytest.fixture(scope="module")
def star(spark):
    t = edge_tables(spark)
    built = factplan.build(t.jobs, t.platforms, t.regions, t.projects)
    return Star(fact=built.fact, workers=factplan.worker_dimension(t.workers), platforms=t.platforms,
                regions=t.regions, projects=t.projects, calendar=t.calendar)


def test_platform_summary(star):
    got = {r.platform_name: (r.total_jobs, r.total_earnings, r.total_completed_jobs)
           for r in reports.platform_summary(star).collect()}
    assert got == {"Gigsmith": (3, 900.0, 2), "Taskharbor": (1, 300.0, 1), "CodeBazaar": (1, 300.0, 3)}


def test_regional_ratio_null_for_zero_or_missing_index(star):
    got = {r.region: r for r in reports.regional_analysis(star).collect()}
    assert set(got) == {"North America", "South asia", "Oceania"}
    assert got["Oceania"].earnings_vs_col_ratio is None
    assert got["South asia"].earnings_vs_col_ratio == pytest.approx(300.0 / 52.0)


def test_worker_performance_profiles(star):
    rows = reports.worker_performance(star).collect()
    by = {(r.worker_id, r.experience_level): r for r in rows}
    # F3 has two conflicting profiles: same figures on both rows.
    assert by[("F3", "Intermediate")].total_jobs == by[("F3", "EXPERT")].total_jobs == 1
    assert by[("F2", "Beginner")].total_jobs == 2 and by[("F2", "Beginner")].gap_days_count == 1
    # F8 is absent from the workers, F4 and F9 have no jobs.
    assert not {"F8", "F4", "F9"} & {r.worker_id for r in rows}


def test_worker_retention_counts_profiles(star):
    got = {r.experience_level: r.worker_count for r in reports.worker_retention(star).collect()}
    assert got == {"Expert": 1, "Beginner": 1, "Intermediate": 1, "EXPERT": 1}


def test_monthly_and_weekend(star):
    months = [(r.year, r.month_number, r.total_jobs, r.active_workers) for r in reports.monthly_trends(star).collect()]
    assert months == [(2025, 1, 2, 1), (2025, 2, 2, 1), (2025, 7, 1, 1), (2025, 12, 1, 1)]
    wk = {r.day_type: (r.job_count, r.total_earnings) for r in reports.weekend_vs_weekday(star).collect()}
    assert wk == {"Weekday": (3, 900.0), "Weekend": (3, 600.0)}


def test_top_workers_ties_and_limit(star):
    rows = reports.top_workers(star, k=2).collect()
    assert [r.worker_id for r in rows] == ["F1", "F2"]


def test_yoy_growth_only_previous_year(spark, star):
    fact = star.fact
    cal = star.calendar
    import datetime as dt

    from gigstar import schemas
    extra = spark.createDataFrame([(20230101, dt.date(2023, 1, 1), 2023, 1, 1, "January", "Sunday", 1, 1)],
                                  schemas.CALENDAR)
    fact2 = fact.unionByName(fact.filter("job_id = 1").withColumn("job_id", fact.job_id + 100)
                             .withColumn("date_id", fact.date_id * 0 + 20230101))
    s2 = Star(fact=fact2, workers=star.workers, platforms=star.platforms, regions=star.regions,
              projects=star.projects, calendar=cal.unionByName(extra))
    got = {(r.platform_name, r.year): r for r in reports.platform_yoy_growth(s2).collect()}
    assert got[("Gigsmith", 2025)].prev_year_earnings is None
    assert got[("Gigsmith", 2023)].yoy_growth is None


def test_experience_median(star):
    got = {r.experience_level: (r.job_count, r.median_earnings) for r in reports.experience_earnings(star).collect()}
    assert got["Beginner"] == (2, 150.0)


def test_orphans_and_unmapped(star):
    oc = {r.check_name: r.orphan_count for r in quality.orphan_counts(star).collect()}
    assert oc == {"orphan_workers": 1, "orphan_platforms": 0, "orphan_dates": 0}
    ow = quality.orphan_workers(star.fact, star.workers).collect()
    assert [(r.worker_id, r.orphan_count) for r in ow] == [("F8", 1)]
    um = {r.key_column: r.unmapped_count for r in quality.unmapped_keys(star.fact).collect()}
    assert um == {"platform_id": 1, "region_id": 2, "project_id": 1}


def test_outliers_flag_without_dropping(star):
    rows = quality.flag_outliers(star.fact).collect()
    assert len(rows) == star.fact.count()
    assert all(r.is_outlier is not None for r in rows)
