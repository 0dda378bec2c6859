"""Reading raw exports and storing layer tables."""

from furrow.sources.schemas import RAW_SCHEMAS, raw_schema
from furrow.sources.raw import read_raw, scan_csv, scan_parquet
from furrow.sources.lake import KeyViolation, Lake, SchemaConflict

__all__ = [
    "RAW_SCHEMAS",
    "raw_schema",
    "read_raw",
    "scan_csv",
    "scan_parquet",
    "KeyViolation",
    "Lake",
    "SchemaConflict",
]
