"""Readers bind by name and fail on missing columns; CSV export round-trips exactly."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gigstar import schemas
from gigstar.sources.csv_tables import export_csv_tables, read_csv_table
from gigstar.sources.tables import conform_to_schema


def test_bind_by_name_and_missing_column(spark):
    df = spark.createDataFrame([("c", "b", "a", 7)], "primary_skill string, experience_level string, worker_id string, x int")
    out = conform_to_schema(df, schemas.RAW_WORKERS)
    assert out.columns == ["worker_id", "experience_level", "primary_skill"]
    assert out.first().asDict() == {"worker_id": "a", "experience_level": "b", "primary_skill": "c"}
    with pytest.raises(ValueError):
        conform_to_schema(df.drop("primary_skill"), schemas.RAW_WORKERS)


def test_csv_round_trip_keeps_space_null_and_empty(spark):
    rows = [("F1", " Expert ", ""), ("F2", None, "a, \"quoted\"\nline"), ("F3", "\tx", None)]
    df = spark.createDataFrame(rows, schemas.RAW_WORKERS)
    out = tempfile.mkdtemp(prefix="gigstar-csv-")
    counts = {r.table_name: r.record_count for r in export_csv_tables({"dim_worker": df}, out).collect()}
    assert counts == {"dim_worker": 3}
    back = read_csv_table(spark, f"{out}/dim_worker", schemas.RAW_WORKERS, multi_line=True)
    assert sorted(back.collect()) == sorted(df.collect())
    # Overwrite replaces earlier output.
    export_csv_tables({"dim_worker": df.limit(1)}, out)
    assert read_csv_table(spark, f"{out}/dim_worker", schemas.RAW_WORKERS, multi_line=True).count() == 1


def test_csv_reads_by_header_and_whole_numbers(spark, tmp_path):
    path = tmp_path / "dim_project"
    path.mkdir()
    (path / "part-0.csv").write_text("job_category,project_id,project_type\nWeb,3.0,Fixed\nData,4,Hourly\n")
    df = read_csv_table(spark, str(path), schemas.PROJECTS)
    assert sorted(df.collect()) == sorted([(3, "Fixed", "Web"), (4, "Hourly", "Data")])
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-0.csv").write_text("project_id,project_type,job_category\n3.5,Fixed,Web\n")
    with pytest.raises(Exception):
        read_csv_table(spark, str(bad), schemas.PROJECTS).collect()


def test_whole_numbers_in_any_form(spark, tmp_path):
    from gigstar.sources.csv_tables import _typed

    texts = ["7", " 8 ", "3.0", "1e3", "-9223372036854775808", "9223372036854775807", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    read = df.select(_typed(F.col("t"), "t", schemas.L).alias("n"))
    assert [r.n for r in read.collect()] == [7, 8, 3, 1000, -2**63, 2**63 - 1, None]
    assert "try_cast" in read._jdf.queryExecution().analyzed().toString().lower()  # plain numbers skip the decimals


def test_fact_csv_round_trip(spark, tmp_path):
    fact = spark.createDataFrame(
        [(1, "F1", None, 2, None, 20250101, 1.25, None, 3, 2.0, 90.0, None, 5.0, 0.0, 1)], schemas.FACT
    )
    export_csv_tables({"fact_job_earnings": fact}, str(tmp_path))
    back = read_csv_table(spark, str(tmp_path / "fact_job_earnings"), schemas.FACT)
    assert back.collect() == fact.collect()


def test_calendar_csv_dates(spark, tmp_path):
    cal = spark.createDataFrame([(20250101, dt.date(2025, 1, 1), 2025, 1, 1, "January", "Wednesday", 0, 1)],
                                schemas.CALENDAR)
    export_csv_tables({"dim_date": cal}, str(tmp_path))
    back = read_csv_table(spark, str(tmp_path / "dim_date"), schemas.CALENDAR, multi_line=True)
    assert back.collect() == cal.collect()
    assert back.select(F.col("full_date")).dtypes == [("full_date", "date")]


def test_delimited_missing_tokens_and_by_name(spark, tmp_path):
    from gigstar.sources.raw_files import read_delimited

    path = tmp_path / "jobs"
    path.mkdir()
    # Made-up rows in a spreadsheet-style export, columns out of order.
    (path / "a.csv").write_text(
        "project_type,project_id,job_category\n"
        "Fixed,1,NA\n"
        "Hourly,2.0,\" Data Entry \"\n"
        "N/A,,None\n"
    )
    rows = sorted(read_delimited(spark, str(path), schemas.PROJECTS).collect(), key=lambda r: str(r.project_id))
    assert [tuple(r) for r in rows] == [(1, "Fixed", None), (2, "Hourly", " Data Entry "), (None, None, None)]


def test_json_record_array(spark, tmp_path):
    from gigstar.sources.raw_files import read_json_records

    (tmp_path / "regions.json").write_text(
        '[\n  {"region_id": 1, "region": "Oceania", "cost_of_living_index": 124.0},\n'
        '  {"region": "Africa", "region_id": 2, "cost_of_living_index": null}\n]\n'
    )
    df = read_json_records(spark, str(tmp_path / "regions.json"), schemas.REGIONS)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Oceania", 124.0), (2, "Africa", None)]


def test_file_order_keeps_first_across_files(spark, tmp_path):
    from gigstar.operators.dedup import keep_first
    from gigstar.sources.raw_files import with_file_order

    path = tmp_path / "feed"
    path.mkdir()
    (path / "part-1.csv").write_text("job_id,v\n1,a\n2,b\n1,c\n")
    (path / "part-2.csv").write_text("job_id,v\n2,d\n3,e\n1,f\n")
    df = with_file_order(spark.read.option("header", "true").csv(str(path)))
    kept = keep_first(df, ["job_id"], ["_seq"]).select("job_id", "v")
    assert sorted(tuple(r) for r in kept.collect()) == [("1", "a"), ("2", "b"), ("3", "e")]


def test_generated_calendar(spark):
    import datetime as dt

    from gigstar.plans.calendar import calendar_days
    from tests.edge_rows import calendar_rows

    got = calendar_days(spark, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()
    assert [tuple(r) for r in got] == calendar_rows(2025)
