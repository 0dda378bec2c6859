"""Audits of raw extracts against bronze: row counts, appended to a log table, and contents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import quality
from furrow.operators.transforms import deal
from furrow.plans.bronze import BRONZE_TABLES
from furrow.sources.lake import Lake

LOG_LAYER, LOG_TABLE = "bronze", "logs"


def audit_bronze(lake: Lake, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the latest raw extract of each bronze table with bronze and
    append one timestamped row per table to the audit log.

    ``extracts`` maps the audit name ('Customers', 'Addresses', 'Items',
    'Orders', 'Order Details') to that table's latest raw extract. A mismatch
    is logged, never raised. Returns the rows just appended, read back.
    """
    tables = {label: table for _, table, _, label in BRONZE_TABLES}
    pairs = {label: (extracts[label], lake.read("bronze", tables[label])) for label in extracts}
    rows = quality.stamp_time(quality.reconcile_counts(pairs))
    path = lake.append(rows, LOG_LAYER, LOG_TABLE)
    return lake.spark.read.parquet(path)


def compare_rows(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """Match rows equal in all columns, each with at most one other: how many
    match, how many of ``extract`` are left over and how many of ``stored``.

    Both sides are counted per distinct row in one aggregation, so nothing is joined.
    """
    columns = extract.columns
    sides = extract.select(F.struct(*columns).alias("row"), F.lit(1).alias("a"), F.lit(0).alias("b")).unionAll(
        stored.select(F.struct(*columns).alias("row"), F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    counted = deal(sides, "row", rows=extract.count() + stored.count()).groupBy("row").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    sums = {
        "matching_rows": F.least("a", "b"),
        "missing_rows": F.greatest(F.col("a") - F.col("b"), F.lit(0)),
        "extra_rows": F.greatest(F.col("b") - F.col("a"), F.lit(0)),
    }
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums.items()])


def audit_contents(lake: Lake, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`compare_rows` for each table of bronze; ``extracts`` as in :func:`audit_bronze`."""
    tables = {label: table for _, table, _, label in BRONZE_TABLES}
    parts = [
        compare_rows(extract, lake.read("bronze", tables[label])).select(F.lit(label).alias("table_name"), "*")
        for label, extract in extracts.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def read_audit_log(lake: Lake) -> DataFrame:
    """The whole audit log; columns added by later runs read as NULL before."""
    return lake.read(LOG_LAYER, LOG_TABLE)
