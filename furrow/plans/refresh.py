"""The nightly run: raw -> bronze (with the next orders extract) -> audit ->
silver with quarantine -> gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.audit import LOG_LAYER, LOG_TABLE, audit_bronze
from furrow.plans.bronze import BRONZE_TABLES, bronze_ingest, table_counts, upsert_orders
from furrow.plans.gold import GOLD_OUTPUTS, gold_build
from furrow.plans.silver import SILVER_OUTPUTS, silver_build
from furrow.sources.lake import Lake
from furrow.sources.raw import read_export

BRONZE_OUTPUTS = [(f"bronze.{table}", "bronze", table) for _, table, _, _ in BRONZE_TABLES]


def nightly_refresh(
    spark: SparkSession, raw_dir: str, lake: Lake, zips: DataFrame, orders_extract: str = "order_updates"
) -> DataFrame:
    """Run every layer in dependency order and report the stored row counts.

    Every step writes whole tables atomically, so after a stop the run can be
    started again from the top: upserts and replaces reach the same state, and
    the audit log gains one more set of rows.
    """
    raw = {name: read_export(spark, raw_dir, name) for name, _, _, _ in BRONZE_TABLES}
    bronze_ingest(lake, raw)
    latest_orders = read_export(spark, raw_dir, orders_extract)
    upsert_orders(lake, latest_orders)
    extracts = {label: raw[name] for name, _, _, label in BRONZE_TABLES}
    extracts["Orders"] = latest_orders
    audit_bronze(lake, extracts)
    silver_build(lake, zips)
    gold_build(lake)
    written = BRONZE_OUTPUTS + SILVER_OUTPUTS + GOLD_OUTPUTS + [(f"{LOG_LAYER}.{LOG_TABLE}", LOG_LAYER, LOG_TABLE)]
    return table_counts(lake, written)
