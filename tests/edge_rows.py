"""A small hand-made set of raw tables with the awkward cases the jobs must handle.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import SparkSession

from gigstar import schemas
from gigstar.sources.tables import RawTables

NAN = math.nan
T0 = dt.datetime(2025, 1, 1, 8, 0, 0)

PLATFORMS = [
    (1, "Gigsmith", "Freelancing", "Crypto"),
    (2, "Taskharbor", "Freelancing", "Bank Transfer"),
    (3, "CodeBazaar", "Agency", "PayPal"),
]
REGIONS = [
    (1, "North America", 131.5),
    (2, "South asia", 52.0),
    (3, "Africa", None),
    (4, "Oceania", 0.0),
]
PROJECTS = [
    (1, "Hourly", "Web Development"),
    (2, "Fixed", "Data Entry"),
    (3, "Hourly", "Data Entry"),
]
WORKERS = [
    ("F1", "Expert", "Web Development"),
    ("F2", "Beginner", "Data Entry"),
    ("F2", "Beginner", "Data Entry"),
    ("F3", "Intermediate", "Web Development "),
    ("F3", "EXPERT", "Web Development "),
    ("F4", None, None),
    ("F9", "Expert", "Copywriting"),
]


def _job(job_id, worker, day, platform, region, ptype, category, earnings, completed, seq,
         hourly=20.0, success=90.0, rating=4.5, rehire=50.0, spend=10.0, duration=5, payment="Card"):
    return (job_id, worker, day, platform, region, ptype, category, payment, earnings, completed, duration,
            hourly, success, rating, rehire, spend, seq, T0 + dt.timedelta(hours=seq))


# Rows in a deliberately scrambled storage order; load_seq gives arrival order.
JOBS = [
    _job(2, "F2", "2025-02-01", "CodeBazaar", "Africa", "Fixed", "Data Entry", None, 1, 5),
    _job(1, "F1", "2025-01-01", "gigsmith", "NORTH AMERICA", "Hourly", "Web Development", 100.0, 2, 1),
    _job(2, "F1", "2025-01-04", "\u00a0TASKHARBOR\t", "south asia", "Fixed", " Data Entry ", 300.0, 1, 2,
         hourly=None),
    _job(3, "F2", "2025-02-03", " codebazaar ", "South Asia", "Hourly", "Data Entry", NAN, 3, 3, rating=None),
    _job(4, "F2", "2025-02-09", "Gig smith", "Antarctica", "Fixed", "Translation", 0.0, 1, 4),
    _job(5, None, "2025-03-01", "Gigsmith", "Oceania", "Hourly", "Web Development", 50.0, 1, 6),
    _job(6, "F3", "2025-02-30", "Gigsmith", "Oceania", "Hourly", "Web Development", 700.0, 1, 7),
    _job(7, "F3", " 2025-03-04", "Gigsmith", "Oceania", "Hourly", "Web Development", 900.0, 1, 8),
    _job(8, "F3", "2025-07-05", "Gigsmith", None, "hourly", "web development", None, None, 9, success=NAN),
    _job(1, "F1", "2025-01-01", "gigsmith", "NORTH AMERICA", "Hourly", "Web Development", 100.0, 2, 1),
    _job(9, "F8", "2025-12-25", "GIGSMITH", "Oceania", "Fixed", "Data Entry\u3000", 500.0, 0, 10),
]

# Kept earnings: 100, 300, null, 0, 50, 700, 900, null, 500 -> median of seven values is 300.
EARNINGS_MEDIAN = 300.0

# (job_id, platform_id, region_id, project_id, date_id, earnings_usd, is_gap_day)
EXPECTED_FACT = {
    (1, 1, 1, 1, 20250101, 100.0, 0),
    (2, 2, 2, 2, 20250104, 300.0, 0),
    (3, 3, 2, 3, 20250203, 300.0, 0),
    (4, None, None, None, 20250209, 0.0, 1),
    (8, 1, None, 1, 20250705, 300.0, 0),
    (9, 1, 4, 2, 20251225, 500.0, 1),
}
EXPECTED_QUARANTINE = {(5, "null_worker_id"), (6, "invalid_work_date"), (7, "invalid_work_date")}


def calendar_rows(year: int = 2025) -> list[tuple]:
    rows = []
    d = dt.date(year, 1, 1)
    while d.year == year:
        rows.append((
            int(d.strftime("%Y%m%d")), d, d.year, (d.month - 1) // 3 + 1, d.month, d.strftime("%B"),
            d.strftime("%A"), int(d.weekday() >= 5), int((d.month, d.day) in {(1, 1), (7, 4), (12, 25)}),
        ))
        d += dt.timedelta(days=1)
    return rows


def edge_tables(spark: SparkSession, jobs: list[tuple] | None = None) -> RawTables:
    return RawTables(
        jobs=spark.createDataFrame(JOBS if jobs is None else jobs, schemas.RAW_JOBS),
        workers=spark.createDataFrame(WORKERS, schemas.RAW_WORKERS),
        platforms=spark.createDataFrame(PLATFORMS, schemas.PLATFORMS),
        regions=spark.createDataFrame(REGIONS, schemas.REGIONS),
        projects=spark.createDataFrame(PROJECTS, schemas.PROJECTS),
        calendar=spark.createDataFrame(calendar_rows(), schemas.CALENDAR),
    )
