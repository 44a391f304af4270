"""Readers and writers: declared-schema Parquet inputs and header CSV exports."""

from gigstar.sources.csv_tables import export_csv_tables, read_csv_table, read_csv_tables
from gigstar.sources.raw_files import read_delimited, read_json_records, with_file_order
from gigstar.sources.tables import RawTables, read_raw_tables, read_table

__all__ = [
    "RawTables", "export_csv_tables", "read_csv_table", "read_csv_tables", "read_delimited",
    "read_json_records", "read_raw_tables", "read_table", "with_file_order",
]
