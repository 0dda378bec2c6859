"""Declared schemas of the raw nightly exports.

Column names keep the source system's mixed case. Timestamps are
``timestamp_ntz``: local business time with no zone, so no session setting can
shift them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ORDERS = _schema(
    ("id", LongType()),
    ("customerId", LongType()),
    ("addressId", LongType()),
    ("createdOn", TimestampNTZType()),
    ("deliveryDate", TimestampNTZType()),
    ("deliveredOn", TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("id", LongType()),
        ("type", StringType()),
        ("status", StringType()),
        ("CreatedOn", StringType()),
    ),
    "addresses": _schema(
        ("id", LongType()),
        ("addressline", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("country", StringType()),
        ("createdOn", StringType()),
    ),
    "products": _schema(
        ("id", LongType()),
        ("Descriptions", StringType()),
        ("Codes", StringType()),
        ("price", DoubleType()),
    ),
    "order_headers": _ORDERS,
    "order_updates": _ORDERS,
    "order_exports": StructType(
        [StructField("exportRow", LongType()), StructField("exportedOn", TimestampNTZType()), *_ORDERS.fields]
    ),
    "order_details": _schema(
        ("OrderId", LongType()),
        ("ItemId", LongType()),
        ("Quantity", LongType()),
    ),
    "zip_codes": _schema(
        ("zip", StringType()),
        ("city", StringType()),
        ("state_name", StringType()),
        ("county_name", StringType()),
        ("population", StringType()),
    ),
}


def raw_schema(name: str) -> StructType:
    return RAW_SCHEMAS[name]
