"""Validation, quarantine and reconciliation checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import any_missing, has_illegal_chars, out_of_order

# A street may hold only ASCII letters, digits, space, dot, comma and hyphen.
ILLEGAL_STREET_CHARS = r"[^a-zA-Z0-9 .,\-]"

MATCH = "SUCCESS (100% Match)"
LOSS = "WARNING (Data Loss)"
DUPLICATION = "WARNING (Data Duplication)"


def address_is_invalid() -> Column:
    """Rejected: no house number, a disallowed street character, or no city.

    Never NULL; an empty street or a missing postal code does not reject.
    """
    return (
        F.col("house_number").isNull()
        | has_illegal_chars("street", ILLEGAL_STREET_CHARS)
        | F.col("city").isNull()
    )


def validate_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("is_invalid", address_is_invalid())


def order_is_invalid(created: str = "created_on", dispatched: str = "dispatch_time", delivered: str = "delivery_time") -> Column:
    """Valid only when creation, dispatch and delivery are all known and in
    order; equal times pass. Never NULL."""
    return any_missing(created, dispatched, delivered) | out_of_order(created, dispatched, delivered)


def validate_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("is_invalid", order_is_invalid())


def quarantine(flagged: DataFrame, flag: str = "is_invalid", keep_flag: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into (valid, rejected). The flag is never NULL, so
    every row lands on exactly one side."""
    valid = flagged.filter(~F.col(flag)).drop(flag)
    rejected = flagged.filter(F.col(flag))
    if not keep_flag:
        rejected = rejected.drop(flag)
    return valid, rejected


def routing_summary(flagged: DataFrame, flag: str = "is_invalid") -> DataFrame:
    """processed, valid and rejected counts in one pass."""
    return flagged.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col(flag)).alias("valid"),
        F.count_if(F.col(flag)).alias("rejected"),
    )


def count_status(difference: Column) -> Column:
    """Verdict of a count reconciliation: 0 matches, positive means rows were
    lost on the way, negative means rows were duplicated (or kept after the
    source dropped them)."""
    return (
        F.when(difference == 0, F.lit(MATCH))
        .when(difference > 0, F.lit(LOSS))
        .otherwise(F.lit(DUPLICATION))
    )


def reconcile_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Row counts of (source, target) per table name, in one Spark job.

    Each side contributes one marker column and no data columns, so scans read
    only row counts; the union is reduced with one grouped aggregation instead
    of a cross join of per-table totals. A zero marker per name keeps tables
    whose two sides are both empty.
    """
    any_side = next(iter(pairs.values()))[0]
    zero = any_side.sparkSession.createDataFrame([(name, 0) for name in pairs], "table_name string, _side int")
    parts = [zero]
    for name, (source, target) in pairs.items():
        parts.append(source.select(F.lit(name).alias("table_name"), F.lit(1).alias("_side")))
        parts.append(target.select(F.lit(name).alias("table_name"), F.lit(2).alias("_side")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(
        F.count_if(F.col("_side") == 1).alias("source_count"),
        F.count_if(F.col("_side") == 2).alias("target_count"),
    )
    diff = F.col("source_count") - F.col("target_count")
    return counts.select(
        "table_name",
        "source_count",
        "target_count",
        diff.alias("difference"),
        count_status(diff).alias("status"),
    )


def stamp_time(df: DataFrame, column: str = "log_timestamp") -> DataFrame:
    """Add the time of the run."""
    return df.withColumn(column, F.current_timestamp())
