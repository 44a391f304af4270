"""The incremental store equals a fact and reports built anew, whatever the order of arrival."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.plans import fact as factplan
from gigstar.plans import reports
from gigstar.plans.incremental import REPORTS, FactStore
from gigstar.plans.reports import Star
from tests.edge_rows import JOBS, _job, edge_tables


def rebuilt(spark, rows):
    t = edge_tables(spark, rows)
    fact = factplan.build_fact(t.jobs, t.platforms, t.regions, t.projects)
    return Star(fact, factplan.worker_dimension(t.workers), t.platforms, t.regions, t.projects, t.calendar)


def same(a, b):
    assert a.columns == b.columns and sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_loads_equal_a_rebuild(spark, tmp_path):
    ordered = sorted(JOBS, key=lambda r: r[16])
    # Records of jobs 4 and 2 that were sent first but arrive last; job 4 then has no valid day.
    late = [_job(4, "F2", "2025-02-31", "Gigsmith", "Africa", "Fixed", "Data Entry", 5.0, 1, 0),
            _job(2, "F2", "2025-03-09", "Gigsmith", "Africa", "Fixed", "Data Entry", None, 4, 0, rehire=1.0)]
    parts = [ordered[:2], ordered[2:6], ordered[6:], late]
    store = FactStore(spark, str(tmp_path / "store"), edge_tables(spark))
    assert store.fact().count() == 0
    received, before = [], {}
    for k, part in enumerate(parts):
        store.load(spark.createDataFrame(part, schemas.RAW_JOBS), f"part {k}")
        received += part
        star = rebuilt(spark, received)
        same(store.fact(), star.fact)
        for name in REPORTS:
            same(store.report(name), getattr(reports, name)(star))
        now = {r.job_id: r for r in star.fact.collect()}
        entry = store.loads().orderBy(F.desc("load")).first()
        assert (entry.records_received, entry.job_count) == (len(part), len(now))
        assert entry.jobs_added == len(set(now) - set(before))
        assert entry.jobs_changed == sum(now[j] != before[j] for j in set(now) & set(before))
        before = now
    assert {(r.job_id, r.reason) for r in store.quarantine().collect()} == {(4, "invalid_work_date"), (5, "null_worker_id"), (6, "invalid_work_date"), (7, "invalid_work_date")}


def test_a_load_counts_once_and_only_when_finished(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), edge_tables(spark))
    first, rest = (spark.createDataFrame(rows, schemas.RAW_JOBS) for rows in (JOBS[:5], JOBS[5:]))
    store.load(first, "a")
    held = sorted(store.fact().collect())
    broken = rest.withColumn("worker_id", F.raise_error(F.lit("connection lost")).cast("string"))
    with pytest.raises(Exception, match="connection lost"):
        store.load(broken, "b")
    store.load(first, "a")
    assert sorted(store.fact().collect()) == held and store.loads().count() == 1
    store.load(rest, "b")
    same(store.fact(), rebuilt(spark, JOBS).fact)


def test_a_load_writes_totals_of_its_own_changes_only(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), edge_tables(spark))
    # Job records made up for the test: one worker per load.
    for k, worker in enumerate(["F1", "F2", "F3"]):
        job = _job(k + 1, worker, "2025-03-09", "Gigsmith", "Africa", "Fixed", "Data Entry", 5.0, 1, k)
        store.load(spark.createDataFrame([job], schemas.RAW_JOBS), worker)
    for row in store.loads().collect():
        written = spark.read.parquet(f"{row.folder}/worker_totals")
        assert [r.worker_id for r in written.collect()] == [row.label]
    assert store.report("monthly_trends").first().active_workers == 3
