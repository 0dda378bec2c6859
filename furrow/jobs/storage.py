"""Jobs that write a lake: bronze loads, the silver and gold builds, single
silver, dead-letter and gold tables, the audit log, catalog registration,
incremental refreshes from an orders extract, and schema evolution.

Each job creates a fresh lake under the shared folder the cluster names in
``spark.checkpoint.dir`` (or uses ``lake_root`` when given), runs, and
returns what it stored, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import cleanse
from furrow.plans import audit, bronze, gold, incremental, refresh, silver
from furrow.plans.model import OrderModel
from furrow.session import run_together, scratch_path
from furrow.sources.lake import Lake
from furrow.sources.raw import read_export, read_postal_lookup

# Catalog name -> bronze table, for registration.
BRONZE_NAMES = {
    "customers": "customers",
    "addresses": "addresses",
    "items": "items",
    "orders": "orders",
    "order_details": "order_details",
}


def open_lake(spark: SparkSession, lake_root: str | None = None) -> Lake:
    return Lake(spark, lake_root or scratch_path(spark, "lake"))


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {name: read_export(spark, raw_dir, name) for name, _, _, _ in bronze.BRONZE_TABLES}


def _latest_extracts(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, raw_dir)
    extracts = {label: raw[name] for name, _, _, label in bronze.BRONZE_TABLES}
    extracts["Orders"] = read_export(spark, raw_dir, "order_updates")
    return extracts


def bronze_ingest(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load the five raw tables into an empty bronze layer; row counts back."""
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    return bronze.table_counts(lake, bronze.bronze_tables())


def bronze_orders_upsert(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze orders after loading order_headers and upserting order_updates."""
    lake = open_lake(spark, lake_root)
    bronze.upsert_orders(lake, read_export(spark, raw_dir, "order_headers"))
    bronze.upsert_orders(lake, read_export(spark, raw_dir, "order_updates"))
    return lake.read("bronze", "orders")


def bronze_order_lines_replace(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze order lines after two replaces: the latest raw rows, repeats kept."""
    lake = open_lake(spark, lake_root)
    lines = read_export(spark, raw_dir, "order_details")
    bronze.replace_order_lines(lake, lines)
    bronze.replace_order_lines(lake, lines)
    return lake.read("bronze", "order_details")


def _incremental_state(spark: SparkSession, raw_dir: str, lake_root: str | None) -> Lake:
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    bronze.upsert_orders(lake, read_export(spark, raw_dir, "order_updates"))
    return lake


def bronze_count_audit(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Audit rows appended after an ingest and the next orders extract."""
    lake = _incremental_state(spark, raw_dir, lake_root)
    return audit.audit_bronze(lake, _latest_extracts(spark, raw_dir))


def audit_log_history(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """The audit log after two audits of the same state, per table."""
    lake = _incremental_state(spark, raw_dir, lake_root)
    audit.audit_bronze(lake, _latest_extracts(spark, raw_dir))
    audit.audit_bronze(lake, _latest_extracts(spark, raw_dir))
    log = audit.read_audit_log(lake)
    return log.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("log_timestamp").alias("distinct_timestamps"),
        F.max_by("status", "log_timestamp").alias("last_status"),
    )


def register_bronze_tables(
    spark: SparkSession, raw_dir: str, lake_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Ingest, register the bronze tables by name, and count through the names."""
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    database = database or f"bronze_{uuid.uuid4().hex[:12]}"
    lake.register("bronze", BRONZE_NAMES, database=database)
    lake.register("bronze", BRONZE_NAMES, database=database)
    out = None
    for name in BRONZE_NAMES:
        part = spark.table(f"`{database}`.`{name}`").select(F.lit(name).alias("table_name"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def _postal_lookup(spark: SparkSession, raw_dir: str, csv: str | None) -> DataFrame:
    return read_postal_lookup(spark, csv) if csv else read_export(spark, raw_dir, "zip_codes")


def silver_build(
    spark: SparkSession, raw_dir: str, lake_root: str | None = None, postal_csv: str | None = None
) -> DataFrame:
    """Bronze from the raw tables, then the seven silver and dead-letter tables. The
    postal lookup comes from the CSV file ``postal_csv`` if one is named."""
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    written = silver.silver_build(lake, _postal_lookup(spark, raw_dir, postal_csv))
    return bronze.table_counts(lake, written)


def gold_build(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze and silver from the raw tables, then the four gold tables."""
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    silver.silver_build(lake, read_export(spark, raw_dir, "zip_codes"))
    written = gold.gold_build(lake)
    return bronze.table_counts(lake, written)


def nightly_refresh(
    spark: SparkSession, raw_dir: str, lake_root: str | None = None, postal_csv: str | None = None
) -> DataFrame:
    """Every layer, with the next orders extract; stored row counts."""
    zips = _postal_lookup(spark, raw_dir, postal_csv)
    return refresh.nightly_refresh(spark, raw_dir, open_lake(spark, lake_root), zips)


def incremental_monthly_kpis(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gold monthly KPIs after the next orders extract, refreshing only the
    months it touches."""
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    silver.silver_build(lake, read_export(spark, raw_dir, "zip_codes"))
    gold.gold_build(lake)
    incremental.refresh_monthly_kpis(lake, read_export(spark, raw_dir, "order_updates"))
    return lake.read("gold", "monthly_kpis")


def incremental_customer_kpis(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gold customer KPIs after the next orders extract, recomputing only the
    customers it touches (the monthly KPIs are refreshed alongside)."""
    lake = open_lake(spark, lake_root)
    bronze.bronze_ingest(lake, _raw(spark, raw_dir))
    silver.silver_build(lake, read_export(spark, raw_dir, "zip_codes"))
    gold.gold_build(lake)
    incremental.apply_orders_extract(lake, read_export(spark, raw_dir, "order_updates"))
    return lake.read("gold", "customer_kpis")


def quarantined_orders_release(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Orders that the next extract moves: out of quarantine because it repairs
    their times, or into it because it breaks them. ``moved_to`` names the layer."""
    lake = _write_orders(spark, raw_dir, lake_root)
    bronze.upsert_orders(lake, read_export(spark, raw_dir, "order_headers"))
    before = {layer: lake.read(layer, "orders").select("id") for layer in ("silver", "dlq")}
    batch = read_export(spark, raw_dir, "order_updates")
    bronze.upsert_orders(lake, batch)
    incremental.refresh_silver_orders(lake, batch)

    def moved(source: str, target: str) -> DataFrame:
        rows = lake.read(target, "orders").join(before[source], "id", "left_semi")
        return rows.select("id", F.lit(target).alias("moved_to"), *[c for c in cleanse.ORDER_COLUMNS if c != "id"])

    columns = ["id", "moved_to", "customer_id", "address_id", "order_type", "coupon_amount"]
    out = moved("dlq", "silver").unionByName(moved("silver", "dlq"))
    return out.select(*columns, "created_on", "dispatch_time", "delivery_time")


def schema_evolving_overwrite(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Silver items overwritten by a version without ``description`` and with
    a new ``price_band``; the dropped column stays, as NULL."""
    lake = open_lake(spark, lake_root)
    items = cleanse.conform_items(read_export(spark, raw_dir, "products"))
    lake.overwrite(items, "silver", "items")
    band = F.when(F.col("price") >= 100, F.lit("bulk")).when(F.col("price").isNotNull(), F.lit("retail"))
    lake.overwrite(items.drop("description").withColumn("price_band", band), "silver", "items")
    return lake.read("silver", "items")


# -- single layer tables, written and read back ------------------------------


def silver_addresses(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cleanse, enrich and judge addresses; write accepted ones to silver and
    rejected ones to the dead-letter table; the stored silver rows."""
    lake = open_lake(spark, lake_root)
    silver.write_addresses(lake, OrderModel.from_raw(spark, raw_dir))
    return lake.read("silver", "addresses")


def dlq_addresses(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """As :func:`silver_addresses`; the stored dead-letter rows."""
    lake = open_lake(spark, lake_root)
    silver.write_addresses(lake, OrderModel.from_raw(spark, raw_dir))
    return lake.read("dlq", "addresses")


def silver_customers(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Conformed customers, written to silver and read back."""
    lake = open_lake(spark, lake_root)
    lake.overwrite(OrderModel.from_raw(spark, raw_dir).silver_customers, "silver", "customers")
    return lake.read("silver", "customers")


def silver_items(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Conformed catalogue items, written to silver and read back."""
    lake = open_lake(spark, lake_root)
    lake.overwrite(OrderModel.from_raw(spark, raw_dir).silver_items, "silver", "items")
    return lake.read("silver", "items")


def silver_order_lines(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Consolidated order lines, written to silver and read back."""
    lake = open_lake(spark, lake_root)
    lake.overwrite(OrderModel.from_raw(spark, raw_dir).silver_order_lines, "silver", "order_details")
    return lake.read("silver", "order_details")


def _write_orders(spark: SparkSession, raw_dir: str, lake_root: str | None) -> Lake:
    lake = open_lake(spark, lake_root)
    m = OrderModel.from_raw(spark, raw_dir)
    run_together(
        lambda: silver.write_addresses(lake, m),
        lambda: lake.overwrite(m.silver_customers, "silver", "customers"),
    )
    silver.write_orders(lake, m)
    return lake


def silver_orders(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write silver addresses and customers, then judge, enrich and route
    orders using those stored tables; the stored silver orders."""
    return _write_orders(spark, raw_dir, lake_root).read("silver", "orders")


def dlq_orders(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """As :func:`silver_orders`; the stored dead-letter orders."""
    return _write_orders(spark, raw_dir, lake_root).read("dlq", "orders")


def _write_gold(spark: SparkSession, raw_dir: str, lake_root: str | None, table: str) -> DataFrame:
    lake = open_lake(spark, lake_root)
    lake.overwrite(getattr(OrderModel.from_raw(spark, raw_dir), table), "gold", table)
    return lake.read("gold", table)


def customer_kpis(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Customer KPIs written to gold and read back."""
    return _write_gold(spark, raw_dir, lake_root, "customer_kpis")


def regional_kpis(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Regional KPIs written to gold and read back."""
    return _write_gold(spark, raw_dir, lake_root, "regional_kpis")


def product_kpis(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Product KPIs written to gold and read back."""
    return _write_gold(spark, raw_dir, lake_root, "product_kpis")


def monthly_kpis(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Monthly KPIs written to gold and read back."""
    return _write_gold(spark, raw_dir, lake_root, "monthly_kpis")
