"""Compare what platforms pay the same worker for the same kind of work."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar.plans.fact import keyed_records
from gigstar.session import stage
from gigstar.sources.tables import RawTables


def platform_effects(pairs: np.ndarray, shares: np.ndarray, jobs: np.ndarray) -> np.ndarray:
    """Least-squares effect per platform from the summed equations of all worker and project pairs.

    ``pairs`` is the matrix of the equations and ``shares`` their right side.
    Platforms are compared only within a linked set, where the effects,
    weighted by ``jobs``, sum to zero.
    """
    effects = np.linalg.pinv(pairs, hermitian=True) @ shares
    linked = np.linalg.matrix_power((pairs != 0) | np.eye(len(pairs), dtype=bool), max(len(pairs), 1)) > 0
    return effects - (linked * jobs) @ effects / (linked @ jobs)


def same_worker_pay(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Per platform: jobs, pay against other platforms for the same worker and project, and plain pay.

    The logarithm of recorded earnings is an effect of the worker and project
    plus an effect of the platform. Jobs are summed per worker, project and
    platform; the first effect then drops out of each pair's equations, which
    add up to one small matrix over the platforms, solved on the driver.
    """
    keyed = keyed_records(raw.jobs, raw.platforms, raw.regions, raw.projects)
    paid = keyed.filter("worker_id is not null and date_id is not null and platform_id is not null and project_id is not null and earnings_usd > 0")
    sums = paid.groupBy("worker_id", "project_id", "platform_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("earnings_usd")).alias("s"))
    # A pair has at most one entry per platform.
    pairs = stage(sums.groupBy("worker_id", "project_id").agg(
        F.collect_list(F.struct("platform_id", "n", "s")).alias("own"), F.sum("n").alias("n"), F.sum("s").alias("s")), "pay-by-pair")
    each = pairs.select("own", F.col("n").alias("all_n"), F.col("s").alias("all_s"), F.inline("own"))
    totals = each.groupBy("platform_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum(F.col("s") - F.col("n") * F.col("all_s") / F.col("all_n")).alias("share"))
    found = totals.join(F.broadcast(raw.platforms), "platform_id").orderBy("platform_id").collect()
    at = {r.platform_id: i for i, r in enumerate(found)}
    matrix = np.zeros((len(at), len(at)))
    both = each.filter("size(own) > 1").select("platform_id", "n", "all_n", F.explode("own").alias("other")).filter("platform_id != other.platform_id")
    for r in both.groupBy("platform_id", F.col("other.platform_id").alias("q")).agg(F.sum(F.col("n") * F.col("other.n") / F.col("all_n")).alias("w")).collect():
        matrix[at[r.platform_id], at[r.q]] -= r.w
        matrix[at[r.platform_id], at[r.platform_id]] += r.w
    jobs, logs = (np.array([r[c] for r in found], float) for c in ("n", "s"))
    effects = platform_effects(matrix, np.array([r.share for r in found]), jobs)
    plain = np.exp(logs / jobs - logs.sum() / jobs.sum()) if found else logs
    rows = [(r.platform_name, r.n, float(e), float(p)) for r, e, p in zip(found, np.exp(effects), plain)]
    return spark.createDataFrame(rows, "platform_name string, job_count bigint, pay_ratio double, plain_ratio double")
