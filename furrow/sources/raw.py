"""Scans of the raw exports.

A raw folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reports read them with their declared schema. Loads into bronze read what is
stored and refuse an export whose columns or types are not the declared ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.sources.schemas import RAW_SCHEMAS


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with every column as text: zeros, outer spaces and quoted
    line breaks stay; an empty field is NULL."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"')
    df = reader.csv(path)
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def read_postal_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The postal-code lookup from its published CSV file, columns found by name."""
    return scan_csv(spark, path).select(*RAW_SCHEMAS["zip_codes"].names)


class ExportChanged(ValueError):
    """A raw export no longer has the declared columns; it is refused whole."""

    def __init__(self, name: str, missing: list[str], added: list[str], retyped: list[str]):
        super().__init__(f"export {name} refused: missing columns {missing}, added {added}, of another type {retyped}")
        self.missing, self.added, self.retyped = missing, added, retyped


def check_export(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its columns in declared order, or :class:`ExportChanged`."""
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing, added = sorted(declared.keys() - stored.keys()), sorted(stored.keys() - declared.keys())
    retyped = sorted(c for c in declared.keys() & stored.keys() if declared[c] != stored[c])
    if missing or added or retyped:
        raise ExportChanged(name, missing, added, retyped)
    return df.select(*declared)


def read_export(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw export as stored, checked against its declared columns."""
    return check_export(scan_parquet(spark, raw_path(raw_dir, name)), name)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw export table by name, with its declared schema."""
    return scan_parquet(spark, raw_path(raw_dir, name), RAW_SCHEMAS[name])
