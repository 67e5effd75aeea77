"""Readers and writers for the stored tables the jobs consume and publish."""

from insightflow.sources.tables import (
    RAW_TABLES,
    read_raw,
    scan_csv,
    scan_parquet,
    scan_table,
    sql_query,
    write_overwrite,
)

__all__ = ["RAW_TABLES", "read_raw", "scan_csv", "scan_parquet", "scan_table", "sql_query", "write_overwrite"]
