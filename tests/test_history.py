"""Record versions, earnings predictions and raw file input against plain Python versions."""

from __future__ import annotations

import datetime as dt
import statistics
from itertools import groupby

from pyspark.sql import functions as F

from gigstar import jobs, schemas
from gigstar.operators.history import record_versions
from gigstar.operators.profile import describe
from gigstar.plans.calendar import calendar_for_jobs
from gigstar.plans.prediction import predict_later_jobs
from gigstar.sources.csv_tables import export_csv_tables
from gigstar.sources.raw_files import read_raw_files
from gigstar.sources.tables import read_raw_tables


def test_versions_match_a_plain_loop(spark, odd_dir):
    df = jobs.read_job_transactions(spark, odd_dir)
    got = sorted((tuple(r) for r in record_versions(df, "job_id", "load_seq", "ingested_at").collect()), key=lambda r: r[:2])
    values = [c for c in df.columns if c not in ("job_id", "load_seq", "ingested_at")]
    want = []
    rows = sorted(df.collect(), key=lambda r: (r.job_id, r.load_seq))
    for job, sent in groupby(rows, key=lambda r: r.job_id):
        versions, last = [], None
        for r in sent:
            state = tuple(r[c] for c in values)
            if last is None or state != last:
                versions.append((state, r.ingested_at))
            last = state
        for i, (state, since) in enumerate(versions):
            until = versions[i + 1][1] if i + 1 < len(versions) else None
            want.append((job, i + 1, *state, since, until, int(until is None)))
    assert got == want


def test_versions_return_after_a_change(spark):
    at = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    rows = [(1, "a", 1, at[0]), (1, "b", 2, at[1]), (1, "b", 2, at[1]), (1, "b", 3, at[2]), (1, "a", 4, at[3]), (1, None, 5, at[4])]
    df = spark.createDataFrame(rows, "id long, v string, seq long, seen timestamp")
    out = record_versions(df, "id", "seq", "seen").orderBy("version").collect()
    assert [(r.version, r.v, r.valid_from, r.is_current) for r in out] == [
        (1, "a", at[0], 0), (2, "b", at[1], 0), (3, "a", at[3], 0), (4, None, at[4], 1)]


def test_predictions_beat_a_margin_and_ignore_later_outcomes(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    kept = jobs.kept_jobs(raw)
    cutoff = "2026-10-01"
    got = {r.job_id: r for r in predict_later_jobs(raw, kept, cutoff).collect()}
    dated = kept.filter("worker_id is not null and earnings_usd is not null and try_to_date(work_date, 'yyyy-MM-dd') is not null")
    before = [r.earnings_usd for r in dated.filter(F.col("work_date") < cutoff).collect()]
    middle = statistics.median(before)
    error = sum(abs(r.actual_earnings - r.predicted_earnings) for r in got.values())
    assert got and error <= 1.1 * sum(abs(r.actual_earnings - middle) for r in got.values())
    late = F.col("work_date") >= cutoff
    changed = kept.withColumn("earnings_usd", F.when(late & F.col("earnings_usd").isNotNull(), F.lit(1e6)).otherwise(F.col("earnings_usd")))
    again = predict_later_jobs(raw, changed.withColumn("client_rating", F.when(late, 0.0).otherwise(F.col("client_rating"))), cutoff)
    assert {r.job_id: r.predicted_earnings for r in again.collect()} == {j: r.predicted_earnings for j, r in got.items()}
    nothing = predict_later_jobs(raw, kept.filter(late), "2026-10-01").select("predicted_earnings").distinct().collect()
    assert [r[0] for r in nothing] == [0.0]


def test_raw_files_keep_text_and_file_order(spark, tmp_path):
    # Made-up job records: line breaks, quotes, separators and outer white space in free text.
    names = [f.name for f in schemas.RAW_JOBS.fields if f.name not in ("load_seq", "ingested_at")]
    texts = [' a "quoted", one ', "two\nlines", "None", "", "N/A "]
    folder = tmp_path / "raw files"
    for number in range(2):
        rows = [(i, f"F{number}", "2026-01-01", t, None, "Fixed", t, "x", 1.5, 1, 2, 3.0, None, 4.0, 5.0, float("nan")) for i, t in enumerate(texts)]
        part = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_JOBS.fields if f.name in names)).coalesce(1)
        export_csv_tables({f"part{number}": part}, str(tmp_path))
        written = next((tmp_path / f"part{number}").glob("*.csv"))
        (folder / "job_transactions").mkdir(parents=True, exist_ok=True)
        # The file written last comes first by name.
        (folder / "job_transactions" / f"jobs-{1 - number}.csv").write_bytes(written.read_bytes())
    for name, line in {"platforms": "platform_id,platform_name,category,payment_cycle\n1,P,c,NA\n",
                       "projects": "job_category,project_id,project_type\nweb,2,Fixed\n",
                       "calendar_days": ",".join(schemas.CALENDAR.fieldNames()) + "\n20260101,2026-01-01,2026,1,1,January,Thursday,0,1\n"}.items():
        (folder / name).mkdir()
        (folder / name / "a.csv").write_text(line)
    for name, text in {"workers": '[{"worker_id": "F1", "experience_level": "NA"}, {"worker_id": "F2"}]', "market_regions": '[{"region_id": 1, "region": "None"}]'}.items():
        (folder / name).mkdir()
        (folder / name / "a.json").write_text(text)
    raw = read_raw_files(spark, str(folder))
    sent = raw.jobs.orderBy("load_seq").collect()
    assert [(r.worker_id, r.job_id) for r in sent] == [(f"F{n}", i) for n in (1, 0) for i in range(5)]
    assert [r.platform for r in sent[:5]] == [' a "quoted", one ', "two\nlines", None, None, "N/A "]
    assert sent[0].marketing_spend is None and sent[0].job_completed == 1
    assert raw.projects.first().asDict() == {"project_id": 2, "project_type": "Fixed", "job_category": "web"}
    assert raw.platforms.first().payment_cycle is None and raw.regions.first().region == "None"
    assert {r.worker_id: r.experience_level for r in raw.workers.collect()} == {"F1": "NA", "F2": None}


def test_describe_empty_and_close_values(spark):
    empty = spark.createDataFrame([], "a double, b long")
    assert [tuple(r) for r in describe(empty, ["b", "a"]).collect()] == [(c, 0, *[None] * 7) for c in ("b", "a")]
    near = spark.createDataFrame([(1e9,), (1e9 + 0.01,)], "a double")
    assert abs(describe(near, ["a"]).first().std - 0.01 / 2 ** 0.5) < 1e-6


def test_calendar_has_only_years_with_jobs(spark):
    days = spark.createDataFrame([("2020-05-01",), ("2025-01-01",), ("0225-01-01",), ("2021-13-01",), (None,)], "work_date string")
    assert {r.year for r in calendar_for_jobs(days).select("year").distinct().collect()} == {225, 2020, 2025}
