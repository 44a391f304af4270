"""Warehouse loads: gate first, repeatable refresh, append-only run log, layout and views."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import tempfile
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.plans import fact as factplan
from gigstar.plans import quality
from gigstar.plans.reports import Star
from gigstar.plans.set_aside import split_star
from gigstar.plans.warehouse import LoadRefused, TableSet, Warehouse, load_warehouse, with_audit_columns
from tests.edge_rows import edge_tables

AT = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def valid_star(spark):
    t = edge_tables(spark)
    built = factplan.build(t.jobs, t.platforms, t.regions, t.projects)
    fact = built.fact.filter("worker_id in ('F1', 'F2') and earnings_usd >= 0")
    workers = factplan.worker_dimension(t.workers).filter("worker_id in ('F1', 'F2')")
    return Star(fact=fact, workers=workers, platforms=t.platforms, regions=t.regions,
                projects=t.projects, calendar=t.calendar)


def new_wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="gigstar-wh-") + "/wh")


def test_audit_columns_replace_incoming(spark):
    df = spark.createDataFrame([("F1", "Expert", "x", dt.datetime(2000, 1, 1))],
                               "worker_id string, experience_level string, primary_skill string, created_at timestamp")
    r = with_audit_columns(df, AT).first()
    assert r.created_at == AT and r.updated_at == AT
    assert "updated_at" not in with_audit_columns(df, AT, updated=False).columns


def test_valid_load_twice(spark, valid_star):
    wh = new_wh(spark)
    first = load_warehouse(wh, valid_star, AT)
    second = load_warehouse(wh, valid_star, AT)
    assert (first.status, second.status) == ("SUCCESS", "SUCCESS")
    expected = sum(df.count() for df in valid_star.tables().values())
    assert first.records_processed == second.records_processed == expected
    log = wh.run_log().orderBy("etl_run_id").collect()
    assert [r.etl_run_id for r in log] == [1, 2]
    assert all(r.run_duration_seconds >= 0 for r in log)
    fact = wh.table("fact_job_earnings")
    assert fact.count() == valid_star.fact.count()
    assert set(fact.columns) == {*schemas.FACT.fieldNames(), "created_at", "date_month"}
    assert "updated_at" in wh.table("dim_worker").columns
    assert "updated_at" not in wh.table("dim_date").columns
    # The five views are registered and answer SQL.
    total = spark.sql("SELECT sum(total_jobs) AS n FROM platform_summary").first().n
    assert total == valid_star.fact.filter(F.col("platform_id").isNotNull()).count()
    for v in ("job_earnings_detailed", "worker_performance", "regional_analysis", "monthly_trends"):
        spark.table(v).limit(1).collect()


def test_invalid_load_keeps_tables_and_logs_failure(spark, valid_star):
    wh = new_wh(spark)
    load_warehouse(wh, valid_star, AT)
    before = sorted(wh.table("fact_job_earnings").drop("created_at").collect())
    bad_fact = valid_star.fact.withColumn("client_rating", F.lit(6.0))
    bad = Star(fact=bad_fact, workers=valid_star.workers, platforms=valid_star.platforms,
               regions=valid_star.regions, projects=valid_star.projects, calendar=valid_star.calendar)
    with pytest.raises(LoadRefused):
        load_warehouse(wh, bad, AT)
    after = sorted(wh.table("fact_job_earnings").drop("created_at").collect())
    assert before == after
    log = wh.run_log().orderBy("etl_run_id").collect()
    assert [(r.etl_run_id, r.status, r.records_processed) for r in log][1] == (2, "FAILED", 0)
    assert "check" in log[1].error_message


def test_full_refresh_is_repeatable(spark, valid_star):
    wh = new_wh(spark)
    a = sorted(wh.full_refresh(valid_star, AT).collect())
    a_rows = sorted(wh.table("fact_job_earnings").collect())
    b = sorted(wh.full_refresh(valid_star, AT).collect())
    assert a == b and sorted(wh.table("fact_job_earnings").collect()) == a_rows
    assert [r.table_name for r in wh.full_refresh(valid_star, AT).collect()] == list(schemas.STAR_TABLES)


def test_layout_partitions_and_stats(spark, valid_star):
    wh = TableSet(spark, tempfile.mkdtemp(prefix="gigstar-wh-") + "/layout")
    wh.load_fact(valid_star.fact)
    wh.analyze("fact_job_earnings")
    t = wh.table("fact_job_earnings")
    assert sorted(t.drop("date_month", "created_at").collect()) == sorted(valid_star.fact.collect())
    assert {r.date_month for r in t.select("date_month").distinct().collect()} == {202501, 202502}
    pruned = t.filter("date_month = 202501")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202501" in plan
    stats = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('fact_job_earnings')} earnings_usd").collect()
    info = {r.info_name: r.info_value for r in stats}
    assert info.get("min") not in (None, "NULL") and info.get("distinct_count") not in (None, "NULL")


def test_load_dimension_and_fact_by_name(spark, valid_star):
    wh = new_wh(spark)
    shuffled = valid_star.platforms.select("payment_cycle", "platform_name", "category", "platform_id")
    assert wh.load_dimension("dim_platform", shuffled, AT) == 3
    assert wh.load_dimension("dim_platform", valid_star.platforms, AT) == 3
    assert wh.table("dim_platform").filter("platform_id = 1").select("platform_name").distinct().first()[0] == "Gigsmith"
    assert wh.load_fact(valid_star.fact, AT) == valid_star.fact.count()
    nulls = wh.table("fact_job_earnings").filter("platform_id is null").count()
    assert nulls == valid_star.fact.filter("platform_id is null").count()


def test_stamps_do_not_depend_on_time_zone(spark, valid_star):
    # A zone-less time means UTC; text formatted by Spark cannot be shifted by the machine's zone.
    tokyo = dt.datetime(2027, 1, 1, 9, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    for at in (AT, tokyo):
        stamped = with_audit_columns(valid_star.workers, at).select(F.date_format("created_at", "yyyy-MM-dd HH:mm"))
        assert {r[0] for r in stamped.collect()} == {"2027-01-01 00:00"}
    wh = new_wh(spark)
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    load_warehouse(wh, valid_star)
    logged = wh.run_log().select(F.unix_micros("etl_timestamp")).first()[0] / 1e6
    assert before - 1 <= logged <= dt.datetime.now(dt.timezone.utc).timestamp()


def test_error_while_writing_leaves_all_tables(spark, valid_star):
    wh = new_wh(spark)
    load_warehouse(wh, valid_star, AT)
    before = {t: sorted(wh.table(t).collect(), key=str) for t in schemas.STAR_TABLES}
    # Valid by every rule, but the fact cannot be written completely.
    breaks = F.when(F.col("marketing_spend").isNull() | F.lit(True), F.raise_error(F.lit("disk gone")).cast("double"))
    rules_hold = replace(valid_star, fact=valid_star.fact.withColumn("marketing_spend", F.lit(1.0)))
    broken = replace(rules_hold, fact=rules_hold.fact.withColumn("marketing_spend", breaks))
    with pytest.raises(Exception, match="disk gone"):
        wh.replace_star(broken, AT)
    later = Warehouse(spark, wh.location)
    for w in (wh, later):
        assert {t: sorted(w.table(t).collect(), key=str) for t in schemas.STAR_TABLES} == before
    with pytest.raises(LoadRefused):
        load_warehouse(later, broken, AT)
    last = later.run_log().orderBy(F.desc("etl_run_id")).first()
    assert (last.etl_run_id, last.status, last.records_processed) == (2, "FAILED", 0)
    assert "disk gone" in last.error_message


def test_open_by_location_in_another_process(spark, valid_star):
    wh = new_wh(spark)
    wh.full_refresh(valid_star, AT)
    expected = wh.relation_counts()
    assert len(expected) == 11 and dict((n, c) for n, _, c in expected)["fact_job_earnings"] == valid_star.fact.count()
    code = (
        "import sys\n"
        "from gigstar.session import build_session\n"
        "from gigstar.plans.warehouse import Warehouse\n"
        "spark = build_session(master='local[2]', conf={'spark.sql.warehouse.dir': sys.argv[2]})\n"
        "for _ in range(2):\n"
        "    print('COUNTS', Warehouse(spark, sys.argv[1]).relation_counts())\n"
    )
    run = subprocess.run([sys.executable, "-c", code, wh.location, tempfile.mkdtemp(prefix="gigstar-other-")],
                         cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300)
    assert [line for line in run.stdout.splitlines() if line.startswith("COUNTS")] == [f"COUNTS {expected}"] * 2, run.stderr[-2000:]


def test_second_load_of_a_location_gets_the_next_id(spark, valid_star):
    location = new_wh(spark).location
    ids = [load_warehouse(Warehouse(spark, location), valid_star, AT).run_id for _ in range(2)]
    assert ids == [1, 2]
    assert Warehouse(spark, location).run_log().count() == 2


def test_set_aside_rows_and_the_rest_make_up_the_star(spark):
    t = edge_tables(spark)
    built = factplan.build(t.jobs, t.platforms, t.regions, t.projects)
    workers = factplan.worker_dimension(t.workers).unionByName(spark.createDataFrame(
        [("F1", None, None), ("F1", "A", None), ("F1", "A", "a"), (None, "A", "a")], schemas.RAW_WORKERS))
    star = Star(fact=built.fact, workers=workers, platforms=t.platforms, regions=t.regions,
                projects=t.projects, calendar=t.calendar)
    split = split_star(star)
    assert all(r.status == "SUCCESS" for r in quality.enforce_constraints(split.star).collect())
    total = sum(df.count() for df in star.tables().values())
    assert sum(df.count() for df in split.star.tables().values()) + split.set_aside.count() == total
    # Of the profiles of F1, the first by level and skill stays; nulls sort last.
    first = split.star.workers.filter("worker_id = 'F1'").collect()
    assert [tuple(r) for r in first] == [("F1", "A", "a")]
    reasons = {(r.table_name, r.row_key): r.rules for r in split.set_aside.filter("table_name = 'dim_worker'").collect()}
    assert reasons["dim_worker", ""] == "worker_id is null" and reasons["dim_worker", "F1"] == "repeated worker_id"
    known = {r.worker_id for r in split.star.workers.collect()}
    lost = {str(r.job_id) for r in star.fact.collect() if r.worker_id not in known}
    assert lost <= {r.row_key for r in split.set_aside.filter("table_name = 'fact_job_earnings'").collect()}


def files_below(folder: str) -> set[Path]:
    return {p for p in Path(folder).rglob("*") if p.is_file()}


def test_old_releases_expire(spark, valid_star):
    wh = new_wh(spark)
    for n in range(1, 5):
        star = replace(valid_star, fact=valid_star.fact.filter(F.col("job_id") <= n))
        load_warehouse(wh, star, AT)
        if n == 2:
            reader = Warehouse(spark, wh.location)
            expected = sorted(reader.table("fact_job_earnings").collect())
        if n > 1:
            assert wh.expire_releases(2) == ([n - 2] if n > 2 else [])
        if n == 3:  # release 2 is no longer the current one, but still open
            assert sorted(reader.table("fact_job_earnings").collect()) == expected
    assert [r.release for r in wh.releases()] == [3, 4] and wh.expire_releases(2) == []
    folders = {p.name for p in Path(wh.location).iterdir() if p.name.startswith("release-")}
    assert folders == {r.folder for r in wh.releases()} and wh.run_log().count() == 4
    assert [Warehouse(spark, wh.location, n).table("fact_job_earnings").agg(F.max("job_id")).first()[0] for n in (3, 4)] == [3, 4]
    with pytest.raises(ValueError, match="expired"):
        Warehouse(spark, wh.location, 1)
    # Another session did not load them, so it removes nothing.
    assert Warehouse(spark, wh.location).expire_releases(1) == []


def test_opening_writes_nothing(spark, valid_star):
    wh = new_wh(spark)
    wh.full_refresh(valid_star, AT)
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = files_below(wh.location), files_below(shared)
    Warehouse(spark, wh.location).relation_counts()
    assert (files_below(wh.location), files_below(shared)) == before


def test_files_stay_sorted_when_tasks_spill(tmp_path):
    code = (
        "import sys, glob\n"
        "import pyarrow.parquet as pq\n"
        "from pyspark.sql import functions as F\n"
        "from gigstar import schemas\n"
        "from gigstar.session import build_session\n"
        "from gigstar.plans.warehouse import TableSet\n"
        "spark = build_session(master='local[2]', conf={'spark.sql.warehouse.dir': sys.argv[1] + '/catalog', 'spark.sql.shuffle.partitions': '2',\n"
        "                                               'spark.shuffle.spill.numElementsForceSpillThreshold': '1000'})\n"
        "fact = spark.range(6000).select('id', F.concat(F.lit('F'), F.pmod(F.hash('id'), F.lit(50))).alias('w'), (20250101 + F.pmod(F.hash('id', F.lit(1)), F.lit(3)) * 100 + F.pmod(F.xxhash64('id'), F.lit(28))).cast('int').alias('d'))\n"
        "fact = fact.select(*[{'job_id': F.col('id'), 'worker_id': F.col('w'), 'date_id': F.col('d')}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FACT.fields])\n"
        "TableSet(spark, sys.argv[1] + '/tables').load_fact(fact)\n"
        "files = glob.glob(sys.argv[1] + '/tables/fact_job_earnings/*/*.parquet')\n"
        "held = [list(zip(*pq.ParquetFile(f).read(['date_id', 'worker_id']).to_pydict().values())) for f in files]\n"
        "print('ROWS', sum(map(len, held)), 'UNSORTED', sum(h != sorted(h) for h in held))\n"
    )
    run = subprocess.run([sys.executable, "-c", code, str(tmp_path)], cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300)
    assert "ROWS 6000 UNSORTED 0" in run.stdout, run.stderr[-2000:]
