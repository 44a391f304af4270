"""Cleaning steps on hand-made rows: keep-first, text, dates, medians, gap flag."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.functions.dates import parse_date_text
from gigstar.functions.text import WHITESPACE, is_padded, strip_ws
from gigstar.operators.dedup import keep_first
from gigstar.operators.impute import impute_median
from gigstar.operators.text_cleaning import case_alias_map, standardize_aliases, trim_text
from gigstar.plans import fact as factplan
from gigstar.plans import quality
from tests.edge_rows import EARNINGS_MEDIAN, EXPECTED_FACT, EXPECTED_QUARANTINE, edge_tables


def test_whitespace_set_is_pythons():
    import sys

    expected = {chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace()}
    assert set(WHITESPACE) == expected and len(WHITESPACE) == 29


def test_strip_and_padded(spark):
    values = [" a b\t", "　x\u001c", " ", "", None, "plain", " y\u0085"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strip_ws("v").alias("s"), is_padded("v").alias("p")).collect()
    assert [r.s for r in got] == [None if v is None else v.strip() for v in values]
    assert [r.p for r in got] == [v is not None and v != v.strip() for v in values]


def test_keep_first_ignores_storage_order(spark):
    raw = edge_tables(spark).jobs
    a = factplan.kept_records(raw)
    b = factplan.kept_records(raw.repartition(7).orderBy(F.rand(3)))
    assert sorted(a.collect()) == sorted(b.collect())
    kept = {r.job_id: r.load_seq for r in a.collect()}
    assert kept[2] == 2 and len(kept) == 9


def test_keep_first_requires_order(spark):
    import pytest

    with pytest.raises(ValueError):
        keep_first(spark.range(3), ["id"], [])


def test_date_text_is_strict(spark):
    cases = {
        "2025-01-31": 20250131, "2024-02-29": 20240229, "2025-02-29": None, "2025-13-01": None,
        " 2025-03-04": None, "2025-03-04 ": None, "2025-3-4": None, "20250304": None,
        "04/03/2025": None, "": None, None: None, "2025-03-04\n": None, "unknown": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.k for r in factplan.with_date_key(df, "d").select("d", F.col("date_id").alias("k")).collect()}
    assert got == cases
    assert df.select(parse_date_text("d")).count() == len(cases)


def test_aliases_replace_whole_values_only(spark):
    t = edge_tables(spark)
    values = ["gigsmith", "GIGSMITH", "gIgSmItH", " gigsmith", "Gigsmith", None, "TASKHARBOR", "Unlisted"]
    df = spark.createDataFrame([(v,) for v in values], "platform string")
    out = [r.platform for r in standardize_aliases(df, "platform", case_alias_map(t.platforms, "platform_name"))
           .collect()]
    assert sorted(out, key=str) == sorted(
        ["Gigsmith", "Gigsmith", "gIgSmItH", " gigsmith", "Gigsmith", None, "Taskharbor", "Unlisted"], key=str
    )


def test_trim_keeps_inner_text_and_null(spark):
    df = spark.createDataFrame([("\tGig smith ", None, "  ")], "platform string, client_region string, x string")
    r = trim_text(df, ["platform", "client_region", "x"]).first()
    assert (r.platform, r.client_region, r.x) == ("Gig smith", None, "")


def test_median_fill_after_dedup(spark):
    t = edge_tables(spark)
    kept = factplan.kept_records(t.jobs)
    filled = {r.job_id: r for r in impute_median(kept, schemas.IMPUTED_MEASURES).collect()}
    assert filled[3].earnings_usd == EARNINGS_MEDIAN
    assert filled[8].earnings_usd == EARNINGS_MEDIAN
    assert filled[2].hourly_rate == 20.0
    assert filled[1].earnings_usd == 100.0
    assert filled[8].job_completed is None


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, v double")
    assert [r.v for r in impute_median(df, ["v"]).collect()] == [None, None]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long, v double")
    assert impute_median(df, ["v"]).count() == 0


def test_fact_rows(spark):
    t = edge_tables(spark)
    built = factplan.build(t.jobs, t.platforms, t.regions, t.projects)
    got = {(r.job_id, r.platform_id, r.region_id, r.project_id, r.date_id, r.earnings_usd, r.is_gap_day)
           for r in built.fact.collect()}
    assert got == EXPECTED_FACT
    assert built.fact.columns == [f.name for f in schemas.FACT.fields]
    assert {(r.job_id, r.reason) for r in built.quarantined.collect()} == EXPECTED_QUARANTINE


def test_fact_and_quarantine_partition_the_jobs(spark):
    t = edge_tables(spark)
    built = factplan.build(t.jobs, t.platforms, t.regions, t.projects)
    fact_ids = {r.job_id for r in built.fact.select("job_id").collect()}
    q_ids = {r.job_id for r in built.quarantined.select("job_id").collect()}
    all_ids = {r.job_id for r in t.jobs.select("job_id").distinct().collect()}
    assert not fact_ids & q_ids and fact_ids | q_ids == all_ids


def test_gap_flag_null_completions_is_zero(spark):
    df = spark.createDataFrame(
        [(1, 10.0, None), (2, None, 3), (3, 0.0, 1), (4, 5.0, 0), (5, 5.0, 2)], "k long, earnings_usd double, job_completed long"
    )
    got = {r.k: r.g for r in df.select("k", factplan.gap_flag().alias("g")).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0}


def test_cleaning_summary(spark):
    t = edge_tables(spark)
    r = quality.cleaning_summary(t.jobs, factplan.kept_records(t.jobs)).first()
    assert r.asDict() == {"rows_before": 11, "rows_after": 9, "rows_removed": 2, "missing_in_raw": 6,
                          "values_filled": 5, "still_missing": 0}


def test_cleaning_summary_all_null_column(spark):
    rows = [list(r) for r in edge_tables(spark).jobs.collect()]
    for r in rows:
        r[13] = None  # client_rating missing everywhere
    t = edge_tables(spark, [tuple(r) for r in rows])
    r = quality.cleaning_summary(t.jobs, factplan.kept_records(t.jobs)).first()
    assert r.still_missing == 9 and r.values_filled == 13


def test_nan_is_missing(spark):
    t = edge_tables(spark)
    kept = factplan.kept_records(t.jobs)
    r = {x.job_id: x for x in kept.collect()}
    assert r[3].earnings_usd is None and r[8].job_success_rate is None
    assert not any(isinstance(v, float) and math.isnan(v) for row in kept.collect() for v in row)
