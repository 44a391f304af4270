"""Each constraint check finds the violation planted for it, and passes a clean star."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gigstar.plans import fact as factplan
from gigstar.plans import quality
from gigstar.plans.reports import Star
from tests.edge_rows import edge_tables


@pytest.fixture(scope="module")
def clean_star(spark):
    t = edge_tables(spark)
    built = factplan.build(t.jobs, t.platforms, t.regions, t.projects)
    fact = built.fact.filter("worker_id in ('F1', 'F2') and earnings_usd >= 0")
    workers = factplan.worker_dimension(t.workers).filter("worker_id in ('F1', 'F2')")
    return Star(fact=fact, workers=workers, platforms=t.platforms, regions=t.regions,
                projects=t.projects, calendar=t.calendar)


def broken(star: Star) -> Star:
    f = star.fact
    one = f.filter("job_id = 1")
    damaged = (
        f.unionByName(one.withColumn("job_id", F.lit(101)).withColumn("worker_id", F.lit("F404")))
        .unionByName(one.withColumn("job_id", F.lit(102)).withColumn("platform_id", F.lit(99)))
        .unionByName(one.withColumn("job_id", F.lit(103)).withColumn("date_id", F.lit(19000101)))
        .unionByName(one.withColumn("job_id", F.lit(104)).withColumn("client_rating", F.lit(6.0))
                     .withColumn("job_duration_days", F.lit(0).cast("long")))
        .unionByName(one.withColumn("job_id", F.lit(105)).withColumn("worker_id", F.lit(None).cast("string")))
        .unionByName(one)
    )
    return Star(fact=damaged, workers=star.workers, platforms=star.platforms, regions=star.regions,
                projects=star.projects, calendar=star.calendar)


def test_clean_star_passes(clean_star):
    rows = quality.enforce_constraints(clean_star).collect()
    assert {r.constraint for r in rows} == {"foreign_key", "unique", "not_null", "check"}
    assert all(r.violations == 0 and r.status == "SUCCESS" for r in rows)


def test_planted_violations(clean_star):
    s = broken(clean_star)
    fk = {(r.job_id, r.key_column, r.key_value) for r in quality.foreign_key_violations(s).collect()}
    assert fk == {(101, "worker_id", "F404"), (102, "platform_id", "99"), (103, "date_id", "19000101")}
    uq = [(r.table_name, r.key_columns, r.key_value, r.occurrences) for r in quality.unique_violations(s).collect()]
    assert uq == [("fact_job_earnings", "job_id", "1", 2)]
    nn = [(r.table_name, r.column_name, r.null_count) for r in quality.not_null_violations(s).collect()]
    assert nn == [("fact_job_earnings", "worker_id", 1)]
    ck = {(r.row_key, r.rule) for r in quality.check_violations(s).collect()}
    assert ck == {("104", "client_rating"), ("104", "job_duration_days")}
    gate = {r.constraint: (r.violations, r.status) for r in quality.enforce_constraints(s).collect()}
    assert gate == {"foreign_key": (3, "FAILED"), "unique": (1, "FAILED"), "not_null": (1, "FAILED"),
                    "check": (2, "FAILED")}
    oc = {r.check_name: (r.orphan_count, r.passed) for r in quality.orphan_counts(s).collect()}
    assert oc == {"orphan_workers": (2, False), "orphan_platforms": (1, False), "orphan_dates": (1, False)}


def test_check_bounds_are_inclusive_and_null_passes(spark):
    from gigstar import schemas

    rows = [(1, 0.0, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0), (2, None, None, None, None, None, None, None, None),
            (3, -0.01, 0, -1.0, 100.01, 5.01, -0.1, -1.0, 2), (4, 1.0, 1, 1.0, 100.0, 5.0, 100.0, 0.0, 1)]
    df = spark.createDataFrame(rows, "job_id long, earnings_usd double, job_duration_days long, hourly_rate double, "
                               "job_success_rate double, client_rating double, rehire_rate double, "
                               "marketing_spend double, is_gap_day int")
    from gigstar.operators.constraints import check_violations

    got = {(r.row_key, r.rule) for r in check_violations({"f": (df, schemas.FACT_SPEC, "job_id")}).collect()}
    assert {k for k, _ in got} == {"3"}
    assert len(got) == 8


def test_require_valid(clean_star):
    from gigstar.operators.constraints import ConstraintViolation, require_valid

    require_valid(quality.enforce_constraints(clean_star))
    with pytest.raises(ConstraintViolation, match="unique=1"):
        require_valid(quality.enforce_constraints(broken(clean_star)))
