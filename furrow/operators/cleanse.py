"""Cleansing and conformance of raw tables into silver shapes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import (
    CAPITAL_CITIES,
    calendar_date,
    classify_order,
    coupon_amount,
    effective_customer_type,
    house_number,
    match_key,
    normalize_upper,
    scrub_place_name,
    street_name,
    to_price,
)
from furrow.operators.transforms import conform, with_surrogate_id

ADDRESS_COLUMNS = ["id", "city", "state", "country", "created_on", "house_number", "street", "postal_code"]
ORDER_COLUMNS = [
    "id",
    "customer_id",
    "address_id",
    "order_type",
    "order_date",
    "dispatch_time",
    "delivery_time",
    "coupon_amount",
    "created_on",
]


def parse_address_line(addresses: DataFrame) -> DataFrame:
    """id, house_number and street split from the raw address line."""
    return addresses.select(
        "id",
        house_number("addressline").alias("house_number"),
        street_name("addressline").alias("street"),
    )


def normalize_places(addresses: DataFrame) -> DataFrame:
    """id with scrubbed, title-cased city and state and upper-cased country."""
    return addresses.select(
        "id",
        scrub_place_name("city").alias("city"),
        scrub_place_name("state").alias("state"),
        normalize_upper("country").alias("country"),
    )


def cleanse_addresses(addresses: DataFrame) -> DataFrame:
    """Raw addresses in silver shape, before the postal-code lookup.

    One projection: the address line is split into house number and street,
    places are normalised and ``createdOn`` is kept as text in ``created_on``.
    """
    return addresses.select(
        "id",
        scrub_place_name("city").alias("city"),
        scrub_place_name("state").alias("state"),
        normalize_upper("country").alias("country"),
        F.col("createdOn").alias("created_on"),
        house_number("addressline").alias("house_number"),
        street_name("addressline").alias("street"),
    )


def build_zip_lookup(zips: DataFrame) -> DataFrame:
    """One postal code per (city_key, state_key): the smallest zip as text.

    Rows missing a city or state name are ignored. The lookup is reference
    data of fixed size, so it stays small whatever the order volume.
    """
    return (
        zips.filter(F.col("city").isNotNull() & F.col("state_name").isNotNull())
        .select(
            match_key("city").alias("city_key"),
            match_key("state_name").alias("state_key"),
            F.col("zip"),
        )
        .groupBy("city_key", "state_key")
        .agg(F.min("zip").alias("postal_code"))
    )


def lookup_postal_code(addresses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on normalised (city, state) keys; adds ``postal_code``.

    The lookup has one row per key pair, so no address is ever multiplied;
    a miss or a NULL city or state gives NULL.
    """
    keyed = addresses.withColumns({"_city_key": match_key("city"), "_state_key": match_key("state")})
    lk = lookup.select(
        F.col("city_key").alias("_city_key"),
        F.col("state_key").alias("_state_key"),
        "postal_code",
    )
    joined = keyed.join(lk, ["_city_key", "_state_key"], "left")
    return joined.select(*addresses.columns, "postal_code")


def conform_customers(customers: DataFrame) -> DataFrame:
    """Silver customers: affiliates are forced to the 'regular' type."""
    return conform(
        customers,
        {
            "id": "id",
            "customer_kind": "type",
            "customer_type": effective_customer_type("type", "status"),
            "created_on": "CreatedOn",
        },
        {"id": "bigint"},
    )


def conform_items(products: DataFrame) -> DataFrame:
    """Silver items: name, stock-code description and a two-decimal price.

    ``Descriptions`` becomes ``item_name`` and ``Codes`` becomes
    ``description``; neither raw name is kept.
    """
    return conform(
        products,
        {"id": "id", "price": to_price("price"), "item_name": "Descriptions", "description": "Codes"},
        {"id": "bigint"},
    )


def consolidate_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order, item) with summed quantity and a unique line id.

    NULL ids form groups of their own. All lines of an order are dealt to one
    task, and so stored together: totals per order then shuffle one row for
    each order, not one for each line. Lines without an order are dealt by item.
    The id is unique by construction (partition index and position).
    """
    typed = conform(
        lines,
        {"order_id": "OrderId", "item_id": "ItemId", "quantity": "Quantity"},
        {"order_id": "bigint", "item_id": "bigint", "quantity": "bigint"},
    )
    dealt = typed.withColumn("_no_order", F.when(F.col("order_id").isNull(), F.col("item_id"))).repartition("order_id", "_no_order")
    summed = dealt.groupBy("order_id", "item_id", "_no_order").agg(F.sum("quantity").alias("quantity"))
    return with_surrogate_id(summed.drop("_no_order"))


def conform_orders(orders: DataFrame) -> DataFrame:
    """Orders with snake_case names; ``deliveryDate`` is the dispatch time."""
    return conform(
        orders,
        {
            "id": "id",
            "customer_id": "customerId",
            "address_id": "addressId",
            "order_date": calendar_date("createdOn"),
            "dispatch_time": "deliveryDate",
            "delivery_time": "deliveredOn",
            "created_on": "createdOn",
        },
        {"id": "bigint", "customer_id": "bigint", "address_id": "bigint"},
    )


def capital_address_ids(silver_addresses: DataFrame, capitals: Iterable[str] = CAPITAL_CITIES) -> DataFrame:
    """Ids of accepted addresses in a capital city (one bigint column)."""
    return silver_addresses.filter(classify_order("city", capitals) == "Metropolitan").select(
        F.col("id").alias("_metro_address_id")
    )


def vip_customer_ids(silver_customers: DataFrame) -> DataFrame:
    """Ids of customers whose type, lower-cased, is exactly 'vip'."""
    return silver_customers.filter(F.lower("customer_type") == "vip").select(F.col("id").alias("_vip_customer_id"))


def enrich_orders(
    orders: DataFrame,
    silver_addresses: DataFrame,
    silver_customers: DataFrame,
    capitals: Iterable[str] = CAPITAL_CITIES,
    coupon: int = 5,
) -> DataFrame:
    """Add ``order_type`` and ``coupon_amount`` to conformed orders.

    Only the ids that matter are joined: accepted addresses in a capital and
    VIP customers. Both are left joins on unique ids, so orders with unknown
    customers or addresses stay and none is multiplied.
    """
    metro = capital_address_ids(silver_addresses, capitals)
    vip = vip_customer_ids(silver_customers)
    joined = orders.join(metro, F.col("address_id") == F.col("_metro_address_id"), "left").join(
        vip, F.col("customer_id") == F.col("_vip_customer_id"), "left"
    )
    order_type = F.when(F.col("_metro_address_id").isNotNull(), F.lit("Metropolitan")).otherwise(F.lit("Regional"))
    vip_type = F.when(F.col("_vip_customer_id").isNotNull(), F.lit("vip"))
    return joined.select(
        *orders.columns,
        order_type.alias("order_type"),
        coupon_amount(vip_type, order_type, coupon).alias("coupon_amount"),
    )
