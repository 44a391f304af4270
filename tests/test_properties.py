"""Properties over the real small tables: partitioning never changes results, rows are kept whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gigstar import jobs, schemas
from gigstar.plans import fact as factplan
from gigstar.plans import quality, reports
from gigstar.sources.tables import RawTables


def _repartitioned(raw: RawTables, n: int) -> RawTables:
    return RawTables(jobs=raw.jobs.repartition(n).orderBy(F.rand(n)), workers=raw.workers.repartition(n),
                     platforms=raw.platforms, regions=raw.regions, projects=raw.projects, calendar=raw.calendar)


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return jobs.raw_tables(spark, odd_dir)


def test_fact_does_not_depend_on_partitioning(spark, raw):
    base = factplan.build(raw.jobs, raw.platforms, raw.regions, raw.projects).fact.collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        r = _repartitioned(raw, 5)
        other = factplan.build(r.jobs, r.platforms, r.regions, r.projects).fact.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(base) == sorted(other)


def test_one_row_per_job_and_lookups_keep_rows(raw):
    kept = factplan.kept_records(raw.jobs)
    n_jobs = raw.jobs.select("job_id").distinct().count()
    assert kept.count() == n_jobs == kept.select("job_id").distinct().count()
    keyed = factplan.with_dimension_keys(kept, raw.platforms, raw.regions, raw.projects)
    assert keyed.count() == n_jobs


def test_fill_leaves_known_values(raw):
    kept = factplan.kept_records(raw.jobs)
    filled = factplan.fill_measures(kept)
    joined = kept.alias("k").join(filled.alias("f"), "job_id")
    for c in schemas.IMPUTED_MEASURES:
        changed = joined.filter(F.col(f"k.{c}").isNotNull() & (F.col(f"k.{c}") != F.col(f"f.{c}"))).count()
        assert changed == 0
        assert filled.filter(F.col(c).isNull()).count() == 0


def test_platform_counts_add_up(spark, odd_dir):
    s = jobs.star(spark, odd_dir)
    total = s.fact.count()
    by_platform = sum(r.total_jobs for r in reports.platform_summary(s).collect())
    unmapped = {r.key_column: r.unmapped_count for r in quality.unmapped_keys(s.fact).collect()}
    assert by_platform + unmapped["platform_id"] == total
