"""Reports as known earlier, stays, periods, fair pay, suggestions and the two-way layout against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gigstar import jobs
from gigstar.functions.text import WHITESPACE
from gigstar.plans import activity
from gigstar.plans.duckdb_sql import BUILD_FACT, MONTHLY_TRENDS
from gigstar.plans.fact_layout import files_to_read, write_by_day_and_worker
from gigstar.plans.fair_pay import platform_effects

TABLES = ["workers", "platforms", "market_regions", "projects", "calendar_days"]


class Received:
    """The raw tables in DuckDB, with the job records that had arrived before a given day."""

    def __init__(self, folder: str) -> None:
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        self.con.execute(f"CREATE VIEW everything AS SELECT * FROM read_parquet('{folder}/job_transactions.parquet')")

    def months(self) -> list[dt.date]:
        return [r[0] for r in self.con.execute("SELECT DISTINCT CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE) FROM everything ORDER BY 1").fetchall()]

    def rows(self, sql: str, before: str = "9999-01-01") -> list[tuple]:
        self.con.execute(f"CREATE OR REPLACE VIEW job_transactions AS SELECT * FROM everything WHERE ingested_at < TIMESTAMPTZ '{before} 00:00:00+00'")
        return self.con.execute(sql).fetchall()


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_reports_as_known(spark, folder):
    received = Received(folder)
    expected = set()
    for month in received.months():
        end = next_month(month)
        for year, number, _, n, earned, mean, _, active in received.rows(MONTHLY_TRENDS, end.isoformat()):
            expected.add((end - dt.timedelta(days=1), year, number, n, earned, mean, active))
    assert set(map(tuple, jobs.reports_as_known(spark, folder).collect())) == expected


def test_stays_and_periods(spark, folder):
    received = Received(folder)
    fact = [(r[1], dt.datetime.strptime(str(r[5]), "%Y%m%d").date()) for r in received.rows(BUILD_FACT)]
    days = defaultdict(list)
    for worker, day in fact:
        days[worker].append(day)
    end = max(d for _, d in fact)
    levels = defaultdict(list)
    for worker, level in {r[:2] for r in received.rows("SELECT * FROM workers")}:
        if worker in days:
            levels[level].append(((max(days[worker]) - min(days[worker])).days, (end - max(days[worker])).days > 90))
    expected = {}
    for level, stays in levels.items():
        share = 1.0
        for stay in sorted({s for s, left in stays if left}):
            risk, left = sum(s >= stay for s, _ in stays), sum(s == stay and gone for s, gone in stays)
            share *= 1 - left / risk
            expected[level, stay] = (risk, left, pytest.approx(share, rel=1e-12, abs=1e-15))
    star = jobs.star(spark, folder)
    assert {(r[0], r[1]): tuple(r)[2:] for r in activity.worker_survival(star).collect()} == expected

    calendar = {r[1] for r in received.rows("SELECT * FROM calendar_days")}
    active = defaultdict(set)
    for worker, day in fact:
        if day in calendar:
            active[day.replace(day=1)].add(worker)
    got = {(r[0], r[1]): r[2] for r in activity.active_workers_by_period(activity.monthly_worker_summaries(star)).collect()}
    month, months = min(active), []
    while month <= max(active):
        months.append(month)
        month = next_month(month)
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), n in got.items():
        exact = len(set().union(*[active[m] for m in months if a <= m <= b]))
        assert abs(n - exact) <= max(2, 0.05 * exact)
    assert activity.active_workers_by_period(activity.monthly_worker_summaries(star).limit(0)).count() == 0


def test_same_worker_pay(spark, folder):
    received = Received(folder)
    unfilled = BUILD_FACT.replace("coalesce(k.earnings_usd, m.m_earnings_usd) AS earnings_usd", "k.earnings_usd AS earnings_usd")
    rows = [(r[1], r[4], r[2], r[6]) for r in received.rows(unfilled) if None not in (r[2], r[4], r[6]) and r[6] > 0]
    pairs, platforms = ({k: i for i, k in enumerate(sorted(set(keys)))} for keys in ([r[:2] for r in rows], [r[2] for r in rows]))
    a, y = np.zeros((len(rows), len(pairs) + len(platforms))), np.log([r[3] for r in rows])
    for i, (worker, project, platform, _) in enumerate(rows):
        a[i, pairs[worker, project]] = a[i, len(pairs) + platforms[platform]] = 1
    effects = np.linalg.lstsq(a, y, rcond=None)[0][len(pairs):]
    count = Counter(r[2] for r in rows)
    n = np.array([count[p] for p in platforms])
    effects -= (effects * n).sum() / n.sum()  # the given tables link all platforms
    names = dict(r[:2] for r in received.rows("SELECT * FROM platforms"))
    expected = {names[p]: (count[p], pytest.approx(math.exp(effects[i]), rel=1e-8),
                           pytest.approx(math.exp(np.mean([v for v, r in zip(y, rows) if r[2] == p]) - y.mean()), rel=1e-9)) for p, i in platforms.items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.same_worker_pay(spark, folder).collect()} == expected


def test_platforms_without_common_workers():
    # Platforms 0 and 1 share a pair (one job each, a logarithm of 1 apart); platform 2 stands alone.
    effects = platform_effects(np.array([[0.5, -0.5, 0], [-0.5, 0.5, 0], [0, 0, 0]]), np.array([0.5, -0.5, 0]), np.array([1.0, 3.0, 2.0]))
    assert effects == pytest.approx([0.75, -0.25, 0])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_names(spark, data_root, tmp_path):
    source = data_root / "odd"
    for t in ["platforms", "market_regions", "projects", "workers", "calendar_days"]:
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    # Made-up spellings: inner spaces, missing and swapped letters, empty text.
    typed = F.array(*map(F.lit, ["Gig smith", "Task harbr", " TASKHARBOR", "", "Gigsmiths ", "Gi smth", "xx", "Gigsmythe"]))
    sent = spark.read.parquet(f"{source}/job_transactions.parquet").withColumn("platform", F.coalesce(F.get(typed, (F.col("load_seq") % 10).cast("int")), "platform"))
    sent.write.parquet(f"{tmp_path}/job_transactions.parquet")
    received = Received(str(tmp_path))
    expected = {}
    for column, table, name in [("platform", "platforms", "platform_name"), ("client_region", "market_regions", "region"),
                                ("project_type", "projects", "project_type"), ("job_category", "projects", "job_category")]:
        stored = {r[0] for r in received.rows(f"SELECT DISTINCT {name} FROM {table}")}
        for spelling, n in Counter(r[0].strip(WHITESPACE).lower() for r in received.rows(f"SELECT {column} FROM job_transactions WHERE {column} IS NOT NULL")).items():
            near = min((edits(spelling[:60], s.lower()) if len(spelling) < 60 else 99, s) for s in stored)
            if near[0]:
                expected[column, spelling] = (n, *((near[1], near[0]) if near[0] <= 2 else (None, None)))
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.suggest_names(spark, str(tmp_path)).collect()} == expected
    assert expected["platform", "gig smith"][1:] == ("Gigsmith", 1)


def test_layout_by_day_and_worker(spark, small_dir, tmp_path):
    fact = jobs.build_fact(spark, small_dir)
    stored = write_by_day_and_worker(fact, str(tmp_path))
    assert stored.fact.exceptAll(fact).count() == fact.exceptAll(stored.fact).count() == 0
    got = files_to_read(stored).collect()
    ranges = stored.ranges.collect()
    assert len(ranges) >= 64 and all(r.rows > 0 for r in ranges) and {r.file_count for r in got} == {len(ranges)}
    counts = Counter()
    for r in fact.select("date_id", "worker_id").collect():
        counts.update([("date_id", str(r.date_id)), ("worker_id", r.worker_id)])
    assert {(r.filter_column, r.filter_value): r.row_count for r in got} == counts
    for column in ("date_id", "worker_id"):
        own = [r.files_to_read for r in got if r.filter_column == column]
        assert sum(own) / len(own) <= len(ranges) / 4
    a_day = stored.fact.select("date_id").first()[0]
    holding = stored.fact.filter(F.col("date_id") == a_day).select(F.input_file_name()).distinct().count()
    assert holding <= next(r.files_to_read for r in got if r.filter_value == str(a_day))
