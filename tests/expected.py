"""Compare a job with its expected-result SQL (DuckDB) on a folder of tables."""

from __future__ import annotations

import math

import duckdb

from gigstar import jobs
from gigstar.plans.duckdb_sql import QUERIES

RAW = ["job_transactions", "workers", "platforms", "market_regions", "projects", "calendar_days"]
JOB_NAMES = {"standardize_aliases": "standardize_aliases_job", "trim_text": "trim_text_job"}
# Jobs that write a whole warehouse or stream; they are exercised in their own tests.
SLOW = {"stream_fact_ingest", "full_refresh", "read_cleaned_tables", "layout_and_stats", "load_fact",
        "load_dimension", "export_cleaned_tables"}
LAZY = sorted(n for n in QUERIES if n not in SLOW)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def _duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def compare_with_sql(spark, tables_dir: str, name: str) -> None:
    fn = getattr(jobs, JOB_NAMES.get(name, name))
    df = fn(spark, tables_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = _duck(tables_dir).execute(QUERIES[name])
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert df.columns == [d[0] for d in rel.description]
    assert len(got) == len(want)
    if "std" in df.columns:
        # Deviations are merged from partial results, so their last digits depend on the partitions.
        at = df.columns.index("std")
        assert all(math.isclose(g[at] or 0.0, w[at] or 0.0, rel_tol=1e-11) for g, w in zip(got, want))
        got, want = ([(*r[:at], r[at] is None, *r[at + 1:]) for r in rows] for rows in (got, want))
    assert got == want
