"""Physical plans have the intended shape: broadcast lookups, pushdown, top-k, no Python UDFs."""

from __future__ import annotations

import re

import pytest

from gigstar import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs.star(spark, small_dir)


def test_lookups_are_broadcast_and_no_python(spark, small_dir):
    raw = jobs.raw_tables(spark, small_dir)
    from gigstar.plans import fact as factplan

    kept = factplan.kept_records(raw.jobs)
    plan = _plan(factplan.with_dimension_keys(kept, raw.platforms, raw.regions, raw.projects))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_keep_first_limits_before_shuffle(spark, small_dir):
    plan = _plan(jobs.dedup_keep_first(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_fact_shuffles_no_raw_text(spark, small_dir, capsys):
    raw = jobs.raw_tables(spark, small_dir)
    from gigstar.plans import fact as factplan

    kept = factplan.keyed_records(raw.jobs, raw.platforms, raw.regions, raw.projects)
    kept.explain("formatted")
    shuffled = [
        re.sub(r"#\d+L?", "", columns).split(", ")
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    ]
    assert [set(c) for c in shuffled if "job_id" in c] == [{*factplan.KEYED_COLUMNS, "load_seq"}]
    assert "WindowGroupLimit" in _plan(kept)


def test_records_of_several_loads_are_keyed_once(spark):
    from pyspark.sql import functions as F

    from gigstar.plans import fact as factplan
    from tests.edge_rows import JOBS, edge_tables

    t = edge_tables(spark)
    # Made-up arrivals: many jobs' first records come in a later load than their repeats.
    load = F.when(F.col("load_seq") != JOBS[0][16], (F.col("load_seq") * 7 % 3).cast("int"))
    stars = list(jobs.stars_by_load(t, load, 3))
    for n, star in enumerate(stars):
        expected = factplan.build_fact(t.jobs.filter(load <= n), t.platforms, t.regions, t.projects)
        assert expected.count() and sorted(map(str, star.fact.collect())) == sorted(map(str, expected.collect()))
    files = {f for star in stars for f in star.fact.inputFiles() if "keyed-jobs" in f}
    assert len({f.rsplit("/", 1)[0] for f in files}) == 1


def test_top_k_is_not_a_full_sort(star):
    from gigstar.plans import reports

    plan = _plan(reports.top_workers(star))
    assert "TakeOrderedAndProject" in plan


def test_reports_prune_and_push_down(star):
    from gigstar.plans import reports

    plan = reports.monthly_trends(star)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_id)]" in plan
    assert "ReadSchema: struct<worker_id:string,date_id:int,earnings_usd:double,job_completed:bigint>" in plan


def test_fact_report_aggregates_before_joining_platforms(star):
    from gigstar.plans import reports

    plan = _plan(reports.platform_summary(star))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
