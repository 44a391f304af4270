"""The queryable warehouse: validated, all-or-nothing replacement of the star.

Every load writes its six tables to a new folder under the warehouse location.
Only when all six are complete is the folder recorded as the current release,
so a load that fails half-way leaves the earlier tables as they were. The run
log and the list of releases are append-only Parquet tables in the same
location, which is all that a later session needs to open the warehouse.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.plans import quality, reports
from gigstar.plans.reports import Star

VIEWS = {
    "job_earnings_detailed": reports.job_earnings_detailed,
    "platform_summary": reports.platform_summary,
    "worker_performance": reports.worker_performance,
    "regional_analysis": reports.regional_analysis,
    "monthly_trends": reports.monthly_trends,
}

# Audit columns each table receives on load: dimensions get both stamps,
# the calendar and the fact only ``created_at``.
UPDATED_AT = {"dim_worker", "dim_platform", "dim_region", "dim_project"}

FACT_TABLE = "fact_job_earnings"
RELEASES = "release bigint, folder string"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def with_audit_columns(df: DataFrame, at: dt.datetime | None = None, updated: bool = True) -> DataFrame:
    """Drop any incoming audit columns and stamp the load time.

    ``at`` fixes the stamp (UTC if it names no zone); without it the query's
    current timestamp is used, the same value on every row of one load.
    """
    stamp = F.current_timestamp()
    if at is not None:
        aware = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
        stamp = F.timestamp_micros(F.lit((aware - EPOCH) // dt.timedelta(microseconds=1)).cast("long"))
    base = df.drop("created_at", "updated_at").withColumn("created_at", stamp)
    return base.withColumn("updated_at", stamp) if updated else base


def month_key(date_id: str = "date_id"):
    """yyyyMM partition key of an integer yyyyMMdd date key."""
    return F.floor(F.col(date_id) / 100).cast("int")


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class TableSet:
    """Star tables stored in one folder, named by a catalog database of their own.

    The files are the truth and the catalog only names them: a session whose
    catalog does not know the folder yet registers what lies in it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.database = "gigstar_" + hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def register(self) -> None:
        """Name the folder's tables in this session's catalog; the files are only read."""
        for table in schemas.STAR_TABLES:
            path = f"{self.folder}/{table}"
            if self.exists(table) or _stored(self.spark, path, schemas.SPEC_BY_TABLE[table].schema) is None:
                continue
            self.spark.catalog.createTable(f"{self.database}.{table}", path=path, source="parquet")
            if table == FACT_TABLE:
                self.spark.catalog.recoverPartitions(f"{self.database}.{table}")

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
        """Append ``df`` to ``table`` by column name; returns the rows written, counted during the write."""
        if self.exists(table):
            df = df.select(*self.table(table).columns)
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", f"{self.folder}/{table}").saveAsTable(self.name(table))
        return int(obs.get["n"])

    def load_dimension(self, table: str, df: DataFrame, at: dt.datetime | None = None) -> int:
        """Append a dimension by column name with audit stamps; returns rows stored."""
        return self.append(with_audit_columns(df, at, updated=table in UPDATED_AT), table)

    def load_fact(self, fact: DataFrame, at: dt.datetime | None = None) -> int:
        """Append the fact (unmatched keys stay null) laid out by month; returns rows stored.

        Rows are range-partitioned on (date_id, worker_id, job_id) and each
        partition is sorted, so a task writes files for one or two months
        with narrow value ranges. The month leads the order, so that the
        writer needs no sort of its own, which would undo this one. The job id makes every key distinct, so
        even one worker's busiest day can be split between tasks.
        """
        order = ["date_id", "worker_id", "job_id"]
        stamped = with_audit_columns(fact, at, updated=False).withColumn("date_month", month_key())
        return self.append(stamped.repartitionByRange(*order).sortWithinPartitions("date_month", *order), FACT_TABLE, ["date_month"])

    def remove(self) -> None:
        """Delete the folder and forget its tables."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def analyze(self, table: str) -> None:
        """Record the table's row count and per-column statistics for the optimizer."""
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS")


class Warehouse:
    """The current release of the star, its report views and the run log, under one location.

    Opening a location changes nothing there. ``release`` opens an earlier
    load that has not expired. One writer at a time is assumed; readers keep
    the release that they opened until they open it again.
    """

    def __init__(self, spark: SparkSession, location: str, release: int | None = None) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._made: dict[int, TableSet] = {}
        opened = [r for r in self.releases() if release in (None, r.release)]
        if release is not None and not opened:
            raise ValueError(f"release {release} does not exist or has expired")
        last = opened[-1] if opened else None
        self.release = last.release if last else 0
        # Appends to a warehouse without a release go to a folder of their own.
        self.tables = TableSet(spark, f"{self.location}/{last.folder if last else 'appended'}")
        self.tables.register()
        if all(self.exists(t) for t in schemas.STAR_TABLES):
            self.register_views()

    def releases(self) -> list[Row]:
        """Number and folder of every load that can be opened, oldest first."""
        made, gone = (_stored(self.spark, f"{self.location}/{name}", RELEASES) for name in ("releases", "expired"))
        if made is None:
            return []
        return (made if gone is None else made.join(gone, "release", "left_anti")).orderBy("release").collect()

    def expire_releases(self, keep: int) -> list[int]:
        """Remove all but the newest ``keep`` releases; returns the numbers of those removed.

        Only releases that this object has loaded are removed, as in a service
        that refreshes the warehouse again and again. Those of earlier sessions
        stay; ``releases`` names their folders. No release shares files with
        another. A release is entered as expired before its files go, so
        nobody opens it half removed. The run log stays whole.
        """
        if keep < 1:
            raise ValueError("at least one release must stay")
        old = [r for r in self.releases()[:-keep] if r.release in self._made]
        if old:
            self.spark.createDataFrame(old, RELEASES).coalesce(1).write.mode("append").parquet(f"{self.location}/expired")
        for r in old:
            self._made.pop(r.release).remove()
        return [r.release for r in old]

    def name(self, table: str) -> str:
        return self.tables.name(table)

    def exists(self, table: str) -> bool:
        return self.tables.exists(table)

    def table(self, table: str) -> DataFrame:
        return self.tables.table(table)

    def load_dimension(self, table: str, df: DataFrame, at: dt.datetime | None = None) -> int:
        """Append a dimension to the current tables; returns rows stored."""
        return self.tables.load_dimension(table, df, at)

    def load_fact(self, fact: DataFrame, at: dt.datetime | None = None) -> int:
        """Append the fact to the current tables; returns rows stored."""
        return self.tables.load_fact(fact, at)

    def replace_star(self, star: Star, at: dt.datetime | None = None) -> dict[str, int]:
        """Replace the six tables with a new star; returns rows stored per table.

        The tables go to a new folder with their statistics; the last step
        records it as the current release. An error before that step leaves
        the warehouse as it was.
        """
        folder = f"release-{uuid.uuid4().hex}"
        new = TableSet(self.spark, f"{self.location}/{folder}")
        counts = {}
        for table, df in star.tables().items():
            counts[table] = new.load_fact(df, at) if table == FACT_TABLE else new.load_dimension(table, df, at)
            new.analyze(table)
        release = max((r.release for r in self.releases()), default=0) + 1
        self.spark.createDataFrame([(release, folder)], RELEASES).coalesce(1).write.mode("append").parquet(
            f"{self.location}/releases")
        self.release, self.tables = release, new
        self._made[release] = new
        return counts

    def star(self) -> Star:
        """The star as stored, without audit columns."""
        def t(name: str) -> DataFrame:
            return self.table(name).select(*schemas.SPEC_BY_TABLE[name].columns)

        return Star(fact=t(FACT_TABLE), workers=t("dim_worker"), platforms=t("dim_platform"),
                    regions=t("dim_region"), projects=t("dim_project"), calendar=t("dim_date"))

    def register_views(self) -> list[str]:
        """(Re)register the five report views over the stored tables."""
        stored = self.star()
        for name, fn in VIEWS.items():
            fn(stored).createOrReplaceTempView(name)
        return list(VIEWS)

    def full_refresh(self, star: Star, at: dt.datetime | None = None, keep: int | None = None) -> DataFrame:
        """Replace the six tables, register the views; returns ``table_name, record_count``.

        With ``keep``, older releases then expire (see ``expire_releases``).
        """
        counts = self.replace_star(star, at)
        self.register_views()
        if keep is not None:
            self.expire_releases(keep)
        rows = [(t, counts[t]) for t in schemas.STAR_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, record_count bigint")

    def relation_counts(self) -> list[tuple[str, str, int]]:
        """Name, type (table or view) and row count, by SQL, of the six tables and five views."""
        names = [(t, "table", self.name(t)) for t in schemas.STAR_TABLES] + [(v, "view", v) for v in VIEWS]
        return [(n, kind, self.spark.sql(f"SELECT count(*) AS n FROM {sql_name}").first().n)
                for n, kind, sql_name in names]

    # --- run log ------------------------------------------------------------------------

    def run_log(self) -> DataFrame:
        """Every load run so far, failed ones included."""
        log = _stored(self.spark, f"{self.location}/etl_metadata", schemas.RUN_LOG)
        return self.spark.createDataFrame([], schemas.RUN_LOG) if log is None else log

    def append_run(self, started: dt.datetime, records: int, status: str, error: str | None,
                   duration: float) -> int:
        """Append one run row with id ``max + 1``; ``started`` names its zone."""
        last = self.run_log().agg(F.max("etl_run_id")).first()[0]
        run_id = (last or 0) + 1
        row = self.spark.createDataFrame(
            [(run_id, started, records, status, error, max(duration, 0.0))], schemas.RUN_LOG
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.location}/etl_metadata")
        return run_id


@dataclass(frozen=True)
class LoadResult:
    run_id: int
    status: str
    records_processed: int
    error_message: str | None


class LoadRefused(RuntimeError):
    """The star broke a constraint, or the load failed; the run was logged as FAILED."""


def _violations_text(report_rows) -> str:
    bad = [f"{r['constraint']}={r['violations']}" for r in report_rows if r["violations"]]
    return "constraint violations: " + ", ".join(bad)


def load_warehouse(wh: Warehouse, star: Star, at: dt.datetime | None = None,
                   raise_on_failure: bool = True) -> LoadResult:
    """Validate, then (only if valid) replace tables, lay out the fact, analyze and register views.

    The run row is appended whatever happens: SUCCESS with the rows stored
    in all six tables, or FAILED with 0 rows and the reason. A failure is
    raised after logging unless ``raise_on_failure`` is False.
    """
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    status, records, error = "FAILED", 0, None
    try:
        gate = quality.enforce_constraints(star).collect()
        if any(r["status"] != "SUCCESS" for r in gate):
            error = _violations_text(gate)
        else:
            counts = wh.replace_star(star, at)
            wh.register_views()
            status, records = "SUCCESS", int(sum(counts.values()))
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    run_id = wh.append_run(started, records, status, error, time.monotonic() - t0)
    result = LoadResult(run_id, status, records, error)
    if status != "SUCCESS" and raise_on_failure:
        raise LoadRefused(f"run {run_id} failed: {error}")
    return result
