"""Gold KPIs: order revenue and the customer, regional, product and monthly views.

Every aggregate groups after a join to a table that is unique on the join key,
so nothing is multiplied; sums and counts aggregate partially before the
shuffle, which keeps a hot customer, state or item as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import days_between, line_amount, mean_half_up, month_key, round_half_up, value_tier


def priced_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Consolidated lines joined to the catalogue; lines of unknown or NULL
    items drop out. Adds ``item_name``, ``price`` and ``amount``."""
    it = items.select(F.col("id").alias("item_id"), "item_name", "price")
    return lines.select("order_id", "item_id", "quantity").join(it, "item_id", "inner").select(
        "order_id",
        "item_id",
        "quantity",
        "item_name",
        "price",
        line_amount("quantity", "price").alias("amount"),
    )


def order_revenue(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Per order_id: exact sum of quantity x price, unrounded, decimal(38,2).

    Orders need not exist: lines of rejected or unknown orders count, and NULL
    order ids form one row.
    """
    return priced_lines(lines, items).groupBy("order_id").agg(F.sum("amount").alias("order_revenue"))


def orders_with_revenue(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Orders left-joined to their revenue; orders without lines get NULL."""
    r = revenue.select(F.col("order_id").alias("id"), "order_revenue")
    return orders.join(r, "id", "left")


def customer_kpis(orders: DataFrame, revenue: DataFrame | None = None) -> DataFrame:
    """Lifetime orders, value (2 dp, NULL if nothing priced), coupons and tier
    per customer_id; unknown and NULL customer ids are rows too. ``revenue`` is
    left out for orders that come with theirs."""
    agg = (
        (orders if revenue is None else orders_with_revenue(orders, revenue))
        .groupBy("customer_id")
        .agg(
            F.count("id").alias("total_lifetime_orders"),
            round_half_up(F.sum("order_revenue"), 2).alias("total_lifetime_value"),
            F.sum("coupon_amount").alias("total_coupons_received"),
        )
    )
    return agg.withColumn("value_tier", value_tier("total_lifetime_value"))


def delivery_days(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Valid orders shipped to an accepted address with that address's state and
    the calendar days from dispatch to delivery."""
    a = addresses.select(F.col("id").alias("address_id"), "state")
    days = days_between("delivery_time", "dispatch_time").alias("delivery_days")
    o = orders.select("id", "customer_id", "address_id", "order_date", days)  # days are shorter to shuffle than two times
    return o.join(a, "address_id", "inner").select("id", "customer_id", "order_date", "state", "delivery_days")


def regional_kpis(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders shipped and mean delivery days (exact, half-up to 1 dp) per state."""
    agg = (
        delivery_days(orders, addresses)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("total_orders_shipped"),
            F.sum("delivery_days").alias("_days"),
            F.count("delivery_days").alias("_n"),
        )
    )
    return agg.select(
        "state",
        "total_orders_shipped",
        mean_half_up("_days", "_n", 1).alias("avg_delivery_time_days"),
    )


def product_kpis(lines: DataFrame, items: DataFrame, consolidated: bool = False) -> DataFrame:
    """Units, revenue (2 dp) and distinct orders per catalogue item.

    Counts every consolidated line of a known item, whatever its order; items
    sharing a name stay separate. Lines known to be ``consolidated`` have an
    item once per order, so counting them counts its orders, and they are added
    up per item before they are priced. For others the
    distinct count is planned as a two-level aggregation on (item, order) then
    item, so a hot item is spread over many tasks.
    """
    if consolidated:
        totals = lines.groupBy("item_id").agg(F.sum("quantity").alias("quantity"), F.count("order_id").alias("orders"))
        catalogue = items.select(F.col("id").alias("item_id"), "item_name", "price")
        priced = totals.join(catalogue, "item_id").withColumn("amount", line_amount("quantity", "price"))
        orders = F.sum("orders")
    else:
        priced = priced_lines(lines, items)
        orders = F.count_distinct("order_id")
    return (
        priced.groupBy(F.col("item_id").alias("id"), "item_name")
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            round_half_up(F.sum("amount"), 2).alias("total_item_revenue"),
            orders.alias("unique_orders_containing_item"),
        )
    )


def monthly_kpis(orders: DataFrame, revenue: DataFrame | None = None) -> DataFrame:
    """Orders, revenue (2 dp, NULL if nothing priced) and coupons per 'yyyy-MM'
    of order_date; months without valid orders are absent. ``revenue`` is left
    out for orders that come with theirs."""
    return (
        (orders if revenue is None else orders_with_revenue(orders, revenue))
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.count("id").alias("total_monthly_orders"),
            round_half_up(F.sum("order_revenue"), 2).alias("total_monthly_revenue"),
            F.sum("coupon_amount").alias("total_monthly_coupons_issued"),
        )
    )
