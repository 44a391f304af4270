"""Streaming ingest: a stop and restart gives the same fact as the batch build."""

from __future__ import annotations

import datetime as dt
import tempfile

from gigstar import schemas
from gigstar.plans import fact as factplan
from gigstar.streaming.fact_stream import Lookups, ingest_available
from tests.edge_rows import JOBS, edge_tables


def _land(spark, rows, landing):
    spark.createDataFrame(rows, schemas.RAW_JOBS).coalesce(1).write.mode("append").parquet(landing)


def test_restart_matches_batch_build(spark):
    t = edge_tables(spark)
    root = tempfile.mkdtemp(prefix="gigstar-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    lookups = Lookups(t.platforms, t.regions, t.projects)
    ordered = sorted(JOBS, key=lambda r: r[16])
    _land(spark, ordered[:4], landing)
    _land(spark, ordered[4:7], landing)
    first = ingest_available(spark, landing, out, ckpt, lookups)
    assert first.count() > 0
    _land(spark, ordered[7:], landing)
    final = ingest_available(spark, landing, out, ckpt, lookups)
    expected = factplan.build(t.jobs, t.platforms, t.regions, t.projects).fact
    assert sorted(final.collect()) == sorted(expected.collect())
    # A rerun with nothing new changes nothing.
    again = ingest_available(spark, landing, out, ckpt, lookups)
    assert sorted(again.collect()) == sorted(expected.collect())
    q = spark.read.parquet(f"{out}/quarantine_jobs").select("job_id").collect()
    assert {r.job_id for r in q} == {5, 6, 7}


def test_earlier_record_arriving_later_wins(spark):
    t = edge_tables(spark)
    root = tempfile.mkdtemp(prefix="gigstar-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    lookups = Lookups(t.platforms, t.regions, t.projects)
    base = list(JOBS[1])
    late = base.copy()
    late[8], late[16] = 999.0, 50  # a re-sent record with a larger load_seq arrives first
    _land(spark, [tuple(late)], landing)
    ingest_available(spark, landing, out, ckpt, lookups)
    base[17] = dt.datetime(2025, 1, 1)
    _land(spark, [tuple(base)], landing)
    fact = ingest_available(spark, landing, out, ckpt, lookups)
    assert [r.earnings_usd for r in fact.collect()] == [100.0]


def test_batches_do_not_read_earlier_ones(spark, tmp_path):
    from gigstar.streaming.fact_stream import keep_new_records, read_store

    # Made up for the test: a stored batch that nobody can read.
    (tmp_path / "kept" / "batch=0").mkdir(parents=True)
    (tmp_path / "kept" / "batch=0" / "part-0.parquet").write_text("not a table")
    keep_new_records(edge_tables(spark).jobs, 1, str(tmp_path))
    ids = [r.job_id for r in read_store(spark, str(tmp_path)).filter("batch = 1").collect()]
    assert sorted(ids) == sorted({r[0] for r in JOBS})


def test_long_running_ingest_stops_and_resumes(spark):
    from gigstar.streaming.fact_stream import start_ingest

    t = edge_tables(spark)
    root = tempfile.mkdtemp(prefix="gigstar-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    lookups = Lookups(t.platforms, t.regions, t.projects)
    ordered = sorted(JOBS, key=lambda r: r[16])
    _land(spark, ordered[:6], landing)
    q = start_ingest(spark, landing, out, ckpt, lookups, interval="1 second")
    q.processAllAvailable()
    q.stop()
    _land(spark, ordered[6:], landing)
    q = start_ingest(spark, landing, out, ckpt, lookups, interval="1 second")
    q.processAllAvailable()
    q.stop()
    fact = spark.read.parquet(f"{out}/fact_job_earnings")
    expected = factplan.build(t.jobs, t.platforms, t.regions, t.projects).fact
    assert sorted(fact.select(*expected.columns).collect()) == sorted(expected.collect())


def test_incremental_store_follows_the_stream(spark, tmp_path):
    from gigstar.plans.incremental import FactStore
    from gigstar.streaming.fact_stream import extend_store

    t = edge_tables(spark)
    landing, store = str(tmp_path / "landing"), FactStore(spark, str(tmp_path / "store"), t)
    for rows in (JOBS[:6], JOBS[6:]):
        _land(spark, rows, landing)
        for _ in range(2):  # the second run finds nothing new
            extend_store(spark, landing, store, str(tmp_path / "checkpoint")).awaitTermination()
    expected = factplan.build(t.jobs, t.platforms, t.regions, t.projects).fact
    assert sorted(store.fact().collect()) == sorted(expected.collect())
    assert store.loads().count() == 2


def test_alerts_come_once_after_the_day(spark, tmp_path):
    from gigstar.streaming.quality_alerts import end_day, watch_available

    # Made-up records: on day 1, two of three lack a worker (one is sent twice); day 2 has no fault but a late work day.
    t = edge_tables(spark)
    base = list(JOBS[1])

    def record(seq, day, hour, worker="F1"):
        row = base.copy()
        row[0], row[1], row[16], row[17] = seq, worker, seq, dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)
        return tuple(row)

    places = [str(tmp_path / n) for n in ("landing", "alerts", "checkpoint")]
    lookups = Lookups(t.platforms, t.regions, t.projects)
    seen = []
    for rows in ([record(1, 1, 0), record(2, 1, 9, None), record(2, 1, 9, None)], [record(3, 1, 23, None)], [record(4, 2, 12)], [record(5, 3, 12, None)]):
        _land(spark, rows, places[0])
        seen.append(sorted(map(tuple, watch_available(spark, *places, lookups).collect())))
    first = (dt.date(2025, 5, 1), "null_worker_id", 2, 3)
    assert seen == [[], [], [first], [first]]
    end_day(spark, places[0], dt.datetime(2025, 5, 4, 2, tzinfo=dt.timezone.utc))
    last = (dt.date(2025, 5, 3), "null_worker_id", 1, 1)
    for _ in range(2):
        assert sorted(map(tuple, watch_available(spark, *places, lookups).collect())) == [first, last]
