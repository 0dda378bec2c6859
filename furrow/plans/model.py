"""The merchant's silver and gold views, derived lazily from bronze-shaped frames.

``OrderModel`` holds the six input frames (customers, addresses, products,
orders, order lines, postal codes) and exposes every derived table as a Spark
plan. Nothing is computed until an action runs, so a caller that needs only
``monthly_kpis`` pays only for the scans, joins and aggregations it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import cleanse, kpis, quality
from furrow.sources.raw import read_raw

def flag_orders(orders: DataFrame, silver_addresses: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Bronze-shaped orders conformed, enriched with type and coupon, and
    judged; enrichment precedes the split so rejected orders carry the same
    columns as accepted ones."""
    enriched = cleanse.enrich_orders(cleanse.conform_orders(orders), silver_addresses, silver_customers)
    return quality.validate_orders(enriched.select(*cleanse.ORDER_COLUMNS))


# Raw export holding each input of the model.
RAW_INPUTS = {
    "customers": "customers",
    "addresses": "addresses",
    "products": "products",
    "orders": "order_headers",
    "lines": "order_details",
    "zips": "zip_codes",
}


class OrderModel:
    def __init__(
        self,
        customers: DataFrame,
        addresses: DataFrame,
        products: DataFrame,
        orders: DataFrame,
        lines: DataFrame,
        zips: DataFrame,
    ):
        self.customers = customers
        self.addresses = addresses
        self.products = products
        self.orders = orders
        self.lines = lines
        self.zips = zips

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, orders: DataFrame | None = None) -> OrderModel:
        """Model over a folder of raw exports, optionally with other orders
        (for example bronze orders after an upsert)."""
        frames = {k: read_raw(spark, raw_dir, v) for k, v in RAW_INPUTS.items() if k != "orders"}
        frames["orders"] = orders if orders is not None else read_raw(spark, raw_dir, "order_headers")
        return cls(**frames)

    # -- addresses ---------------------------------------------------------

    @cached_property
    def zip_lookup(self) -> DataFrame:
        return cleanse.build_zip_lookup(self.zips)

    @cached_property
    def addresses_flagged(self) -> DataFrame:
        clean = cleanse.cleanse_addresses(self.addresses)
        enriched = cleanse.lookup_postal_code(clean, self.zip_lookup)
        return quality.validate_addresses(enriched.select(*cleanse.ADDRESS_COLUMNS))

    @cached_property
    def silver_addresses(self) -> DataFrame:
        return quality.quarantine(self.addresses_flagged)[0]

    @cached_property
    def dlq_addresses(self) -> DataFrame:
        return quality.quarantine(self.addresses_flagged, keep_flag=True)[1]

    # -- customers, items, lines -------------------------------------------

    @cached_property
    def silver_customers(self) -> DataFrame:
        return cleanse.conform_customers(self.customers)

    @cached_property
    def silver_items(self) -> DataFrame:
        return cleanse.conform_items(self.products)

    @cached_property
    def silver_order_lines(self) -> DataFrame:
        return cleanse.consolidate_order_lines(self.lines)

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Raw lines with silver names and types, not consolidated.

        Revenue and unit sums are linear in quantity, so aggregating these
        directly gives the same totals as the consolidated lines while saving
        the shuffle on (order, item).
        """
        return self.lines.select(
            F.col("OrderId").try_cast("bigint").alias("order_id"),
            F.col("ItemId").try_cast("bigint").alias("item_id"),
            F.col("Quantity").try_cast("bigint").alias("quantity"),
        )

    # -- orders ------------------------------------------------------------

    @cached_property
    def orders_conformed(self) -> DataFrame:
        return cleanse.conform_orders(self.orders)

    @cached_property
    def orders_flagged(self) -> DataFrame:
        """Every order with type, coupon and ``is_invalid``."""
        return flag_orders(self.orders, self.silver_addresses, self.silver_customers)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return quality.quarantine(self.orders_flagged)[0]

    @cached_property
    def valid_orders(self) -> DataFrame:
        """The orders of silver without type and coupon, for what uses neither:
        it reads only the orders, not the addresses and customers."""
        return self.orders_conformed.filter(~quality.order_is_invalid())

    @cached_property
    def dlq_orders(self) -> DataFrame:
        return quality.quarantine(self.orders_flagged)[1]

    # -- gold --------------------------------------------------------------

    @cached_property
    def order_revenue(self) -> DataFrame:
        return kpis.order_revenue(self.typed_lines, self.silver_items)

    @cached_property
    def orders_with_revenue(self) -> DataFrame:
        """Valid orders with their revenue (NULL when no priced line)."""
        return kpis.orders_with_revenue(self.silver_orders, self.order_revenue)

    @cached_property
    def valid_orders_with_revenue(self) -> DataFrame:
        """As :attr:`orders_with_revenue`, without type and coupon."""
        return kpis.orders_with_revenue(self.valid_orders, self.order_revenue)

    @cached_property
    def customer_kpis(self) -> DataFrame:
        return kpis.customer_kpis(self.silver_orders, self.order_revenue)

    @cached_property
    def regional_kpis(self) -> DataFrame:
        return kpis.regional_kpis(self.valid_orders, self.silver_addresses)

    @cached_property
    def product_kpis(self) -> DataFrame:
        return kpis.product_kpis(self.typed_lines, self.silver_items)

    @cached_property
    def monthly_kpis(self) -> DataFrame:
        return kpis.monthly_kpis(self.silver_orders, self.order_revenue)

    @cached_property
    def delivery_days(self) -> DataFrame:
        """Valid orders shipped to accepted addresses, with state and days."""
        return kpis.delivery_days(self.valid_orders, self.silver_addresses)
