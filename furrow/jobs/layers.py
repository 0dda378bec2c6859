"""Silver, dead-letter and gold tables computed straight from the raw exports.

Each job builds the lazy model over ``raw_dir`` and returns one of its plans,
so the tables can be inspected or joined without a stored lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import cleanse, quality
from furrow.plans.model import OrderModel
from furrow.sources.raw import read_raw


def address_line_parse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """House number and cleaned street of every raw address line."""
    return cleanse.parse_address_line(read_raw(spark, raw_dir, "addresses"))


def place_name_normalize(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scrubbed, normalised city, state and country of every address."""
    return cleanse.normalize_places(read_raw(spark, raw_dir, "addresses"))


def zip_lookup_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One postal code per normalised (city, state) pair of the lookup."""
    return cleanse.build_zip_lookup(read_raw(spark, raw_dir, "zip_codes"))


def postal_code_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Postal code of every address by normalised city and state."""
    m = OrderModel.from_raw(spark, raw_dir)
    return m.addresses_flagged.select("id", "postal_code")


def silver_addresses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed, enriched and accepted addresses."""
    return OrderModel.from_raw(spark, raw_dir).silver_addresses


def dlq_addresses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rejected addresses, cleansed as in silver, with ``is_invalid``."""
    return OrderModel.from_raw(spark, raw_dir).dlq_addresses


def address_routing_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Addresses processed, accepted and quarantined."""
    return quality.routing_summary(OrderModel.from_raw(spark, raw_dir).addresses_flagged)


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed customers with affiliates forced to 'regular'."""
    return OrderModel.from_raw(spark, raw_dir).silver_customers


def silver_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed catalogue items with a two-decimal price."""
    return OrderModel.from_raw(spark, raw_dir).silver_items


def silver_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines consolidated per (order, item) with a unique line id."""
    return OrderModel.from_raw(spark, raw_dir).silver_order_lines


def order_validation_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Timeline verdict of every order."""
    orders = cleanse.conform_orders(read_raw(spark, raw_dir, "order_headers"))
    return orders.select("id", quality.order_is_invalid().alias("is_invalid"))


def order_type_classification(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Metropolitan or Regional for every order."""
    return OrderModel.from_raw(spark, raw_dir).orders_flagged.select("id", "order_type")


def order_coupons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coupon granted on every order."""
    return OrderModel.from_raw(spark, raw_dir).orders_flagged.select("id", "coupon_amount")


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders, enriched with type and coupon."""
    return OrderModel.from_raw(spark, raw_dir).silver_orders


def dlq_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with impossible or missing timelines, enriched like silver."""
    return OrderModel.from_raw(spark, raw_dir).dlq_orders


def order_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact revenue of every order id that has a priced line."""
    return OrderModel.from_raw(spark, raw_dir).order_revenue


def customer_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime orders, value, coupons and value tier per customer."""
    return OrderModel.from_raw(spark, raw_dir).customer_kpis


def regional_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders shipped and mean delivery days per state."""
    return OrderModel.from_raw(spark, raw_dir).regional_kpis


def product_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units, revenue and distinct orders per catalogue item."""
    return OrderModel.from_raw(spark, raw_dir).product_kpis


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and coupons per calendar month."""
    return OrderModel.from_raw(spark, raw_dir).monthly_kpis


def affiliate_customers_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customers whose type is exactly 'affiliate' (case and spaces matter)."""
    return read_raw(spark, raw_dir, "customers").filter(F.col("type") == "affiliate")
