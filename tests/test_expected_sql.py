"""Every job against its expected-result SQL (DuckDB) on the small tables and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys. Values must be
equal exactly, doubles included, because sums are exact decimals on both
sides; NaN compares equal to NaN.
"""

from __future__ import annotations

import pytest

from tests.expected import LAZY, SLOW, compare_with_sql


@pytest.mark.parametrize("name", LAZY)
def test_small_tables(spark, small_dir, name):
    compare_with_sql(spark, small_dir, name)


@pytest.mark.parametrize("name", LAZY)
def test_odd_tables(spark, odd_dir, name):
    compare_with_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", sorted(SLOW - {"stream_fact_ingest"}))
def test_writing_jobs(spark, small_dir, name):
    compare_with_sql(spark, small_dir, name)
