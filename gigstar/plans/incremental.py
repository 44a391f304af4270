"""Keep the fact and its reports current by adding newly arrived records to them.

A load reads the new records, the ids of stored jobs, and totals: how often
each measure value occurs, and sums per platform, region, worker and month.
All totals can be added up, so medians and reports follow from them without
reading earlier records again. Each load writes the sums of its own changes
only; they are added up over all loads when a report is read. Stored records and totals leave missing
measures open; the medians of the latest load, which is all that a late record
can move everywhere at once, fill them when the fact or a report is read.

Every load writes a folder of its own. It counts only once the last step has
entered it in the table of loads, so an interrupted load leaves no trace and
can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigstar import schemas
from gigstar.functions.numeric import SUM_DECIMAL
from gigstar.operators.joins import sized_side
from gigstar.operators.quantiles import exact_quantiles
from gigstar.plans import fact as factplan
from gigstar.plans import reports
from gigstar.plans.fact import KEYED_COLUMNS
from gigstar.sources.tables import RawTables

MEASURES = schemas.IMPUTED_MEASURES
KEYED = T.StructType([f for f in schemas.FACT.fields if f.name in KEYED_COLUMNS])
#: A stored record: ``replaces`` is the ``load_seq`` of the job's stored record whose place it takes.
RECORD = T.StructType([*KEYED.fields, T.StructField("load_seq", T.LongType()), T.StructField("replaces", T.LongType())])
LOADS = ("load bigint, label string, folder string, replaced bigint, records_received bigint, jobs_added bigint, "
         "jobs_changed bigint, job_count bigint, total_earnings double, medians map<string, double>")

MONTH = ["year", "month_number", "month_name"]
MISSING = [f"no_{m}" for m in MEASURES]
#: The stored tables of sums, each by its key columns; coarser groups are added up from them.
TOTALS = {"lookup_totals": ["platform_id", "region_id", *MISSING], "worker_totals": [*MONTH, "worker_id"]}
SUMS = ["jobs", "gaps", "open_gaps", "completed", "has_completed", *[f"{p}_{m}" for m in MEASURES for p in ("sum", "has")]]


def in_fact() -> Column:
    return F.col("worker_id").isNotNull() & F.col("date_id").isNotNull()


def _summands(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fact rows among ``changes`` with the keys and summands of all totals; rows with ``n`` = -1 are taken away.

    ``gaps`` counts gap days whatever the median; ``open_gaps`` those that
    are one only if no earnings or zero are filled in.
    """
    n, earned = F.col("n"), F.col("earnings_usd")
    idle = F.coalesce(F.col("job_completed") == 0, F.lit(False))
    rows = changes.filter(in_fact()).join(F.broadcast(calendar.select("date_id", *MONTH)), "date_id", "left")

    def signed(m: str) -> Column:
        value = F.col(m).cast(SUM_DECIMAL)
        return F.when(n < 0, -value).otherwise(value)

    return rows.withColumns({
        **{f"no_{m}": F.col(m).isNull() for m in MEASURES},
        "jobs": n,
        "gaps": F.when(idle | F.coalesce(earned == 0, F.lit(False)), n).otherwise(0),
        "open_gaps": F.when(earned.isNull() & ~idle, n).otherwise(0),
        "completed": F.coalesce(F.col("job_completed"), F.lit(0)) * n,
        "has_completed": F.when(F.col("job_completed").isNotNull(), n).otherwise(0),
        **{f"sum_{m}": signed(m) for m in MEASURES},
        **{f"has_{m}": F.when(F.col(m).isNotNull(), n).otherwise(0) for m in MEASURES},
    })


def _added(rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sums added up by key; what has come to no rows is left out."""
    def total(c: str) -> Column:
        if c.startswith("sum_"):
            return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
        return F.sum(c).cast("bigint")

    return rows.groupBy(*keys).agg(*[total(c).alias(c) for c in sums]).filter(" or ".join(f"{c} != 0" for c in sums))


def _filled(totals: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Sums and counts as the reports take them, with missing measures filled by their medians."""
    short = {"earnings_usd": "earn", "hourly_rate": "rate", "client_rating": "rating", "job_success_rate": "succ", "rehire_rate": "rehire"}
    out = {"total_jobs": F.col("jobs")}
    for m, name in short.items():
        if medians.get(m) is None:
            out[f"_n_{name}"] = F.col(f"has_{m}")
            filled = F.col(f"sum_{m}")
        else:
            out[f"_n_{name}"] = F.col("jobs")
            filled = F.col(f"sum_{m}") + F.lit(medians[m]).cast(SUM_DECIMAL) * (F.col("jobs") - F.col(f"has_{m}"))
        out[f"_s_{name}"] = F.when(out[f"_n_{name}"] > 0, filled)
    done = F.when(F.col("has_completed") > 0, F.col("completed"))
    gaps = F.col("gaps") if medians.get("earnings_usd") else F.col("gaps") + F.col("open_gaps")
    return totals.withColumns({**out, "total_completed_jobs": done, "_completed": done, "_gaps": gaps})


def _fact(records: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fact rows of stored records, missing measures filled."""
    return factplan.fact_from_keyed(records.select(*KEYED_COLUMNS).fillna(medians) if medians else records)


def _monthly_trends(sums: Callable[..., DataFrame], medians: dict[str, float], tables: RawTables) -> DataFrame:
    active = sums("worker_totals", [*MONTH, "worker_id"]).groupBy(*MONTH).agg(F.count(F.lit(1)).alias("active_workers"))
    months = _filled(sums("worker_totals", MONTH), medians).join(active, MONTH)  # leaves out days that the calendar lacks
    earned = F.col("_s_earn").cast("double")
    return months.select(*MONTH, "total_jobs", earned.alias("total_earnings"), F.try_divide(earned, F.col("_n_earn").cast("double")).alias("avg_earnings"),
                         F.col("_completed").alias("total_completed"), "active_workers").orderBy("year", "month_number")


#: Reports made from totals, medians and the other tables.
REPORTS = {
    "platform_summary": lambda sums, medians, t: reports.platform_summary_of(_filled(sums("lookup_totals", ["platform_id"]), medians), t.platforms),
    "worker_performance": lambda sums, medians, t: reports.worker_performance_of(_filled(sums("worker_totals", ["worker_id"]), medians), factplan.worker_dimension(t.workers)),
    "regional_analysis": lambda sums, medians, t: reports.regional_analysis_of(_filled(sums("lookup_totals", ["region_id"]), medians), t.regions),
    "monthly_trends": _monthly_trends,
}


class FactStore:
    """A fact, its quarantine and the totals of four reports under one folder, extended load by load.

    ``tables`` gives the lookup tables, the calendar and the worker profiles;
    its job records are not read. One load at a time is assumed. Rows and
    values always equal a fact built anew from all records received.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: RawTables) -> None:
        self.spark, self.folder, self.tables = spark, folder.rstrip("/"), tables

    def loads(self) -> DataFrame:
        """One row per finished load, in order of ``load``."""
        try:
            return self.spark.read.schema(LOADS).parquet(f"{self.folder}/loads")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOADS)

    def _records(self, loads: list) -> DataFrame:
        """The stored record of each job, with missing measures."""
        if not loads:
            return self.spark.createDataFrame([], RECORD)
        stored = self.spark.read.schema(RECORD).parquet(*[f"{r.folder}/records" for r in loads])
        if any(r.replaced for r in loads):
            gone = stored.filter("replaces is not null").select("job_id", F.col("replaces").alias("load_seq"))
            stored = stored.join(gone, ["job_id", "load_seq"], "left_anti")
        return stored

    def _finished(self) -> list:
        return self.loads().orderBy("load").collect()  # a short list: one row per load

    def fact(self) -> DataFrame:
        """The fact as of the latest load."""
        loads = self._finished()
        return _fact(self._records(loads), loads[-1].medians if loads else {})

    def quarantine(self) -> DataFrame:
        """Stored records without a worker or a valid day, with the reason and missing measures."""
        reason = factplan.quarantine_reason(F.col("date_id"))
        return self._records(self._finished()).select("*", reason.alias("reason")).filter("reason is not null")

    def _sums(self, folders: list[str], table: str, keys: list[str]) -> DataFrame:
        """A table of ``TOTALS`` added up over the loads in ``folders``, by some of its key columns."""
        rows = _added(self.spark.read.parquet(*[f"{f}/{table}" for f in folders]), keys, SUMS)
        return rows.filter("jobs != 0")

    def report(self, name: str) -> DataFrame:
        """One of ``REPORTS`` as of the latest load, from the totals of all loads."""
        loads = self._finished()
        return REPORTS[name](partial(self._sums, [r.folder for r in loads]), loads[-1].medians, self.tables)

    def load(self, records: DataFrame, label: str) -> None:
        """Take in newly arrived job records; a label that was loaded before changes nothing.

        The record with the smallest ``load_seq`` counts for a job, also if
        it arrives later than others. Of the stored records only the ids are
        read, and the rows of jobs that such a late record replaces.
        """
        done = self._finished()
        if any(r.label == label for r in done):
            return
        spark, part, t = self.spark, f"{self.folder}/load-{uuid.uuid4().hex}", self.tables
        last = done[-1] if done else None

        first = factplan.keyed_records(records, t.platforms, t.regions, t.projects, with_order=True)
        if done:
            first = sized_side(first)
            held = self._records(done).select("job_id", F.col("load_seq").alias("replaces")).join(first.select("job_id"), "job_id", "left_semi")
            first = first.join(held, "job_id", "left").filter("replaces is null or load_seq < replaces")
        else:
            first = first.withColumn("replaces", F.lit(None).cast("long"))
        first.select(*RECORD.fieldNames()).write.parquet(f"{part}/records")
        new = spark.read.schema(RECORD).parquet(f"{part}/records")
        size = new.agg(F.count_if(F.col("replaces").isNotNull()).alias("replaced"), F.count_if(in_fact()).alias("in_fact")).first()
        changes, redone = new.withColumn("n", F.lit(1)), None
        if size.replaced:
            wanted = new.filter("replaces is not null").select("job_id", F.col("replaces").alias("load_seq"))
            redone = sized_side(self._records(done).join(wanted, ["job_id", "load_seq"], "left_semi").select(*RECORD.fieldNames()))
            changes = changes.unionByName(redone.withColumn("n", F.lit(-1)))

        def add(name: str, rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
            _added(rows, keys, sums).write.parquet(f"{part}/{name}")
            return spark.read.parquet(f"{part}/{name}")

        values = changes.unpivot(["n"], list(MEASURES), "measure", "value").filter("value is not null")
        values = values.groupBy("measure", "value").agg(F.sum("n").alias("rows"))
        if last:
            values = values.unionByName(spark.read.parquet(f"{last.folder}/values"))
        summands = _summands(changes, t.calendar)
        with ThreadPoolExecutor(max_workers=len(TOTALS)) as pool:
            totals = [pool.submit(add, name, summands, keys, SUMS) for name, keys in TOTALS.items()]
            values = add("values", values, ["measure", "value"], ["rows"])
            medians = {r.measure: r.value for r in exact_quantiles(values, "value", [0.5], ["measure"], weight_col="rows").collect()}
            for written in totals:
                written.result()

        everything = _filled(self._sums([*[r.folder for r in done], part], "lookup_totals", MISSING), medians)
        now = everything.agg(F.sum("jobs").alias("jobs"), F.sum("_s_earn").cast("double").alias("earned")).first()
        stayed, changed = self._revised(redone, new, last.medians, medians) if size.replaced else (0, 0)
        moved = [m for m in MEASURES if last and last.medians.get(m) != medians.get(m)]
        if moved:
            changed += self._refilled(done, redone, moved)
        entry = (len(done) + 1, label, part, size.replaced, records.count(), size.in_fact - stayed, changed, now.jobs or 0, now.earned, medians)
        spark.createDataFrame([entry], LOADS).coalesce(1).write.mode("append").parquet(f"{self.folder}/loads")

    def _refilled(self, done: list[Row], redone: DataFrame | None, moved: list[str]) -> int:
        """Earlier fact rows, still in place, that lack a measure whose median has moved."""
        lacks = reduce(lambda a, b: a | b, [F.col(f"no_{m}") for m in moved])
        n = self._sums([r.folder for r in done], "lookup_totals", MISSING).filter(lacks).agg(F.sum("jobs")).first()[0] or 0
        if redone is not None:
            n -= redone.filter(in_fact()).filter(reduce(lambda a, b: a | b, [F.col(m).isNull() for m in moved])).count()
        return n

    def _revised(self, old: DataFrame, new: DataFrame, before: dict[str, float], medians: dict[str, float]) -> tuple[int, int]:
        """Of the replaced records: how many were and stay in the fact, and how many of these differ once filled."""
        a, b = _fact(old, before).alias("a"), _fact(new.filter("replaces is not null"), medians).alias("b")
        same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in schemas.FACT.fieldNames()])
        return tuple(a.join(b, "job_id").agg(F.count(F.lit(1)), F.count_if(~same)).first())
