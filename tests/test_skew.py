"""Hot keys: one worker with a third of all rows and one job id re-sent a third of the time.

The tables are a copy of the odd tables rewritten by the test; results must
still equal the expected-result SQL.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from gigstar import jobs
from tests.expected import RAW, compare_with_sql


@pytest.fixture(scope="module")
def skewed_dir(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="gigstar-skew-")
    jt = spark.read.parquet(f"{odd_dir}/job_transactions.parquet")
    hot_job = jt.agg(F.min("job_id")).first()[0]
    skewed = jt.withColumn(
        "worker_id", F.when(F.col("load_seq") % 3 == 0, F.lit("F100007")).otherwise(F.col("worker_id"))
    ).withColumn(
        "job_id", F.when(F.col("load_seq") % 3 == 1, F.lit(hot_job)).otherwise(F.col("job_id"))
    )
    skewed.write.parquet(f"{out}/job_transactions.parquet")
    for t in RAW:
        if t != "job_transactions":
            spark.read.parquet(f"{odd_dir}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", [
    "dedup_keep_first", "build_fact", "worker_performance", "monthly_trends", "experience_earnings",
    "worker_retention", "foreign_key_violations", "orphan_counts", "job_earnings_detailed",
    "profile_duplicates", "unique_violations", "worker_monthly_earnings",
])
def test_hot_keys(spark, skewed_dir, name):
    compare_with_sql(spark, skewed_dir, name)


def test_hot_job_keeps_its_first_record(spark, skewed_dir):
    raw = spark.read.parquet(f"{skewed_dir}/job_transactions.parquet")
    hot = raw.groupBy("job_id").count().orderBy(F.desc("count")).first().job_id
    first_seq = raw.filter(F.col("job_id") == hot).agg(F.min("load_seq")).first()[0]
    kept = jobs.dedup_keep_first(spark, skewed_dir).filter(F.col("job_id") == hot).collect()
    assert [r.load_seq for r in kept] == [first_seq]
