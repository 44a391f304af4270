"""Exact quantiles against a brute-force reference (numpy), over even, skewed and extreme distributions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gigstar.operators.profile import describe
from gigstar.operators.quantiles import approx_quantiles_wide, exact_quantiles, exact_quantiles_wide

PROBS = [0.0, 0.25, 0.5, 0.55, 0.75, 1.0]


@pytest.mark.parametrize("n,seed", [(1, 0), (2, 1), (9, 2), (3000, 3), (40000, 4)])
def test_exact_quantiles_match_numpy(spark, n, seed):
    rng = np.random.default_rng(seed)
    vals = np.round(rng.lognormal(5, 1.5, n), 2)
    vals[rng.random(n) < 0.2] = 42.0  # many ties
    groups = rng.integers(0, 3, n)
    rows = [(int(g), float(v)) for g, v in zip(groups, vals)] + [(None, 1.0), (None, 3.0), (1, None), (2, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    out = exact_quantiles(df, "v", PROBS, ["g"]).collect()
    assert out
    for r in out:
        arr = np.array([1.0, 3.0]) if r.g is None else vals[groups == r.g]
        assert r.value == pytest.approx(float(np.quantile(arr, r.quantile)), rel=1e-12, abs=1e-12)


def test_value_with_most_rows(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([np.full(30000, 5.0), np.round(rng.normal(100, 10, 20000), 2)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    one = exact_quantiles_wide(df, ["v"], [0.25, 0.5, 0.9], ["a", "b", "c"]).first()
    assert one.v_a == np.quantile(vals, 0.25)
    assert one.v_b == pytest.approx(np.quantile(vals, 0.5), abs=1e-9)
    assert one.v_c == pytest.approx(np.quantile(vals, 0.9), abs=1e-9)


@pytest.mark.parametrize("values", [
    1.0 + np.arange(5000) * 2.0**-52,  # neighbouring numbers
    np.concatenate([-(10.0 ** np.arange(-300, 300, 1.5)), [0.0, -0.0, 5e-324], 10.0 ** np.arange(-300, 300, 1.5)]),
    np.random.default_rng(3).normal(0, 1, 60000),  # all values differ
])
def test_extreme_distributions(spark, values):
    df = spark.createDataFrame([(float(v),) for v in np.random.default_rng(1).permutation(values)], "v double")
    got = {r.quantile: r.value for r in exact_quantiles(df, "v", PROBS).collect()}
    assert got == {q: pytest.approx(float(np.quantile(values, q)), rel=1e-15, abs=0) for q in PROBS}


def test_groups_of_unknown_number(spark):
    df = spark.range(3000).selectExpr("id % 500 AS g", "CAST(id AS double) AS v")
    got = exact_quantiles(df, "v", [0.5], ["g"], broadcast_targets=False).collect()
    assert {r.g: r.value for r in got} == {g: g + 1250.0 for g in range(500)}


def test_even_count_median_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles_wide(df, ["v"], [0.5]).first()[0] == 2.5


def test_approx_within_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = rng.normal(0, 1, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = approx_quantiles_wide(df, ["v"], [0.5], ["m"]).first().v_m
    n = len(vals)
    assert (vals < got).sum() <= n / 2 + 0.001 * n
    assert (vals <= got).sum() >= n / 2 - 0.001 * n


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = np.round(rng.normal(50, 20, 501), 2)
    rows = [(float(x), None, float(i % 7)) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, empty double, b double").withColumn("one", F.lit(3.0))
    got = {r.measure: r for r in describe(df, ["a", "empty", "b", "one"]).collect()}
    assert got["a"]["count"] == 501
    assert got["a"].mean == pytest.approx(a.mean(), rel=1e-12)
    assert got["a"].std == pytest.approx(a.std(ddof=1), rel=1e-9)
    assert got["a"].p25 == pytest.approx(np.quantile(a, 0.25), abs=1e-9)
    assert got["a"].p75 == pytest.approx(np.quantile(a, 0.75), abs=1e-9)
    assert got["empty"]["count"] == 0 and got["empty"].mean is None and got["empty"].p50 is None
    assert got["one"].std == 0.0
    assert [r.measure for r in describe(df, ["a", "empty", "b", "one"]).collect()] == ["a", "empty", "b", "one"]
