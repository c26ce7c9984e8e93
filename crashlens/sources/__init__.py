"""Reading crash-report tables from Parquet, ORC, JSON or CSV."""

from crashlens.sources.csv import (
    CSV_DIALECT,
    read_csv_header,
    read_csv_typed,
    read_csv_untyped,
    read_csv_with_quarantine,
)
from crashlens.sources.manifest import ingest_manifest
from crashlens.sources.tables import load_source, read_crash_tables, read_table

__all__ = [
    "CSV_DIALECT",
    "ingest_manifest",
    "load_source",
    "read_crash_tables",
    "read_csv_header",
    "read_csv_typed",
    "read_csv_untyped",
    "read_csv_with_quarantine",
    "read_table",
]
