"""Approximate medians and quartiles stay within their stated rank error (checked by brute force)."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from gigstar import jobs, schemas
from gigstar.plans.duckdb_sql import BUILD_FACT, DEDUP_KEEP_FIRST
from tests.expected import RAW


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def _duck(tables_dir):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _within(values: np.ndarray, v: float, q: float, tol: float) -> bool:
    n = len(values)
    return (values < v).sum() <= q * n + tol * n and (values <= v).sum() >= q * n - tol * n


def test_impute_median_approx_bound(spark, tables):
    con = _duck(tables)
    kept = con.execute(DEDUP_KEEP_FIRST).df()
    raw = kept.set_index("job_id")
    out = jobs.impute_median_approx(spark, tables).toPandas().set_index("job_id").reindex(raw.index)
    for c in schemas.IMPUTED_MEASURES:
        known = raw[c].dropna().to_numpy()
        missing = raw[c].isna()
        fills = set(out.loc[missing[missing].index, c])
        assert len(fills) == 1
        assert _within(known, fills.pop(), 0.5, 0.001)
        assert (out.loc[~missing, c] == raw.loc[~missing, c]).all()


def test_describe_approx_bound(spark, tables):
    fact = _duck(tables).execute(BUILD_FACT).df()
    got = {r.measure: r for r in jobs.describe_measures_approx(spark, tables).collect()}
    exact = {r.measure: r for r in jobs.describe_measures(spark, tables).collect()}
    for c in schemas.FACT_MEASURES:
        values = fact[c].dropna().to_numpy(dtype=float)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _within(values, got[c][name], q, 0.01)
        for k in ("count", "mean", "std", "min", "max"):
            assert got[c][k] == exact[c][k]
