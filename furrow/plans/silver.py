"""Bronze -> silver and dead-letter tables, in dependency order."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from furrow.operators import quality
from furrow.plans.model import OrderModel, flag_orders
from furrow.session import run_together
from furrow.sources.lake import Lake

# (name to report, layer, table) of everything silver_build writes.
SILVER_OUTPUTS = [
    ("silver.addresses", "silver", "addresses"),
    ("silver.customers", "silver", "customers"),
    ("silver.items", "silver", "items"),
    ("silver.order_details", "silver", "order_details"),
    ("silver.orders", "silver", "orders"),
    ("dlq.addresses", "dlq", "addresses"),
    ("dlq.orders", "dlq", "orders"),
]


def bronze_model(lake: Lake, zips: DataFrame) -> OrderModel:
    return OrderModel(
        customers=lake.read("bronze", "customers"),
        addresses=lake.read("bronze", "addresses"),
        products=lake.read("bronze", "items"),
        orders=lake.read("bronze", "orders"),
        lines=lake.read("bronze", "order_details"),
        zips=zips,
    )


def _split_write(lake: Lake, flagged: DataFrame, table: str, keep_flag: bool) -> None:
    """Write accepted rows to silver and rejected rows to the dead-letter
    table from one judged frame, judged once (persisted across both writes)."""
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = quality.quarantine(flagged, keep_flag=keep_flag)
        lake.overwrite(valid, "silver", table)
        lake.overwrite(rejected, "dlq", table)
    finally:
        flagged.unpersist()


def write_addresses(lake: Lake, m: OrderModel) -> None:
    """Accepted addresses to silver, rejected ones (with ``is_invalid``) to the
    dead-letter table, from one judged frame."""
    _split_write(lake, m.addresses_flagged, "addresses", keep_flag=True)


def write_orders(lake: Lake, m: OrderModel) -> None:
    """Valid orders to silver and rejected ones to the dead-letter table,
    enriched from the silver addresses and customers already stored in
    ``lake`` (written earlier in the same run)."""
    orders = flag_orders(m.orders, lake.read("silver", "addresses"), lake.read("silver", "customers"))
    _split_write(lake, orders, "orders", keep_flag=False)


def silver_build(lake: Lake, zips: DataFrame) -> list[tuple[str, str, str]]:
    """Write the five silver and two dead-letter tables from bronze.

    Addresses are written first; orders are enriched from the silver addresses
    and customers this run stored. Every write keeps columns of earlier
    versions (as NULL) and replaces the rows. Returns what was written.
    """
    m = bronze_model(lake, zips)
    # Addresses, customers, items and order lines are independent of each
    # other: their jobs run side by side. Orders wait for addresses and customers.
    run_together(
        lambda: write_addresses(lake, m),
        lambda: lake.overwrite(m.silver_customers, "silver", "customers"),
        lambda: lake.overwrite(m.silver_items, "silver", "items"),
        lambda: lake.overwrite(m.silver_order_lines, "silver", "order_details"),
    )
    write_orders(lake, m)
    return SILVER_OUTPUTS
