"""Business reports over the silver and gold views.

Growth, rankings, regional reach, customer behaviour and basket analysis, each
as one Spark plan over the raw exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions import mean_half_up, month_key, round_half_up, value_tier
from furrow.operators import cleanse, graph, quality, ranking, sequences
from furrow.operators.baskets import frequent_pairs
from furrow.operators.kpis import priced_lines
from furrow.plans.model import OrderModel
from furrow.session import cut_lineage
from furrow.sources.raw import read_raw

# Lower bounds, in dollars, of the order-value bands of the histogram.
ORDER_VALUE_BANDS = (0, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)


def _month_index(month: Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' text, for calendar arithmetic."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def monthly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month revenue change in percent.

    The previous month is the calendar month before; a gap month is never
    bridged to an older one. The lag runs over the monthly aggregate, one row
    per calendar month, so its single window partition stays tiny.
    """
    o = OrderModel.from_raw(spark, raw_dir).valid_orders_with_revenue
    monthly = o.groupBy(month_key("order_date").alias("order_month")).agg(round_half_up(F.sum("order_revenue"), 2).alias("revenue"))
    m = monthly.withColumn("_idx", _month_index(F.col("order_month")))
    w = Window.orderBy("_idx")
    prev = F.when(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lag("revenue").over(w))
    with_prev = m.withColumn("prev_revenue", prev)
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0) & F.col("revenue").isNotNull(),
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double") * 100,
    )
    return with_prev.select("order_month", "revenue", "prev_revenue", growth.alias("mom_growth_pct"))


def top_products_by_revenue(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling items by revenue, ties kept."""
    p = OrderModel.from_raw(spark, raw_dir).product_kpis
    top = ranking.top_k_with_ties(p, "total_item_revenue", k)
    return top.select("rank", "id", "item_name", "total_item_revenue", "total_units_sold")


def monthly_item_units(m: OrderModel) -> DataFrame:
    """Units per (order_month, item) over lines of valid orders and known items."""
    orders = m.valid_orders.select(F.col("id").alias("order_id"), month_key("order_date").alias("order_month"))
    items = m.silver_items.select(F.col("id").alias("item_id"))
    lines = m.typed_lines.join(items, "item_id", "left_semi")
    return (
        lines.join(orders, "order_id", "inner")
        .groupBy("order_month", "item_id")
        .agg(F.sum("quantity").alias("units"))
    )


def top_products_per_month(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """The k items with most units in each month, ties kept."""
    units = monthly_item_units(OrderModel.from_raw(spark, raw_dir))
    top = ranking.top_k_per_group(units, ["order_month"], "units", k)
    return top.select("order_month", "item_id", "units", "rank")


def state_market_penetration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accepted addresses, ordering customers and valid orders per state."""
    m = OrderModel.from_raw(spark, raw_dir)
    addresses = m.silver_addresses.groupBy("state").agg(F.count(F.lit(1)).alias("address_count"))
    orders = m.delivery_days.groupBy(F.col("state").alias("_state")).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("order_count"),
    )
    joined = addresses.join(orders, F.col("state").eqNullSafe(F.col("_state")), "left")
    return joined.select(
        "state",
        "address_count",
        F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )


def late_delivery_rate_by_state(spark: SparkSession, raw_dir: str, max_days: int = 7) -> DataFrame:
    """Share of shipped valid orders per state taking more than ``max_days``."""
    d = OrderModel.from_raw(spark, raw_dir).delivery_days
    agg = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivery_days") > max_days).alias("late_orders"),
    )
    return agg.withColumn("late_share", F.col("late_orders").cast("double") / F.col("orders"))


def customer_value_tier_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and their total lifetime value per value tier."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders_with_revenue
    value = o.groupBy("customer_id").agg(round_half_up(F.sum("order_revenue"), 2).alias("total_lifetime_value"))
    return value.groupBy(value_tier("total_lifetime_value").alias("value_tier")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_lifetime_value").alias("total_value"),
    )


def top_vip_customers(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """VIP customers ranked by lifetime value, ties kept."""
    m = OrderModel.from_raw(spark, raw_dir)
    vip = m.silver_customers.filter(F.lower("customer_type") == "vip").select(F.col("id").alias("customer_id"))
    kpis = m.customer_kpis.join(vip, "customer_id", "left_semi")
    top = ranking.top_k_with_ties(kpis, "total_lifetime_value", k)
    return top.select(
        "rank", "customer_id", "total_lifetime_value", "total_lifetime_orders", "total_coupons_received"
    )


def state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders, revenue and coupons per ship-to state."""
    m = OrderModel.from_raw(spark, raw_dir)
    a = m.silver_addresses.select(F.col("id").alias("address_id"), "state")
    o = m.orders_with_revenue.join(a, "address_id", "inner")
    return o.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.sum("order_revenue"), 2).alias("revenue"),
        F.sum("coupon_amount").alias("coupons"),
    )


def monthly_revenue_by_order_type_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per (month, order type) with month subtotals and a
    grand total (NULL order_type / order_month mark the rolled-up rows)."""
    o = OrderModel.from_raw(spark, raw_dir).orders_with_revenue
    return o.rollup(month_key("order_date").alias("order_month"), "order_type").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.sum("order_revenue"), 2).alias("revenue"),
    )


def daily_order_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders, coupons and revenue per calendar day."""
    o = OrderModel.from_raw(spark, raw_dir).orders_with_revenue
    return o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("coupon_amount").alias("coupons"),
        round_half_up(F.sum("order_revenue"), 2).alias("revenue"),
    )


def customer_churn_flags(
    spark: SparkSession, raw_dir: str, as_of: str | None = None, gap_days: int = 180
) -> DataFrame:
    """Customers whose last valid order lies more than ``gap_days`` before
    ``as_of`` (default: the last order date of the data)."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders
    ref = F.lit(as_of).cast("date") if as_of else o.agg(F.max("order_date")).scalar()
    per = o.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_date").alias("last_order_date"),
    )
    days = F.datediff(ref, F.col("last_order_date"))
    return per.select(
        "customer_id",
        "orders",
        "last_order_date",
        days.alias("days_since_last"),
        (days > gap_days).alias("churned"),
    )


def monthly_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active customers per (first-order month, months since)."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders.filter(F.col("customer_id").isNotNull())
    active = o.select("customer_id", month_key("order_date").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "customer_id")
    since = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).alias("months_since")
    counts = joined.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_customers")


def repeat_purchase_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median days between consecutive valid orders of each repeat customer.

    Gaps come from distinct order days (so the per-customer window stays small)
    and the median is an exact, frequency-weighted percentile whose buffer holds
    one entry per distinct gap value.
    """
    o = OrderModel.from_raw(spark, raw_dir).valid_orders.filter(F.col("customer_id").isNotNull())
    gaps = sequences.day_gaps(o, "customer_id", "order_date")
    medians = gaps.groupBy("customer_id").agg(
        F.expr("percentile(gap, 0.5, freq)").alias("median_gap_days"),
        (F.sum("freq") + 1).alias("orders"),
    )
    return medians.select("customer_id", F.col("orders").cast("bigint"), F.col("median_gap_days").cast("double"))


def customer_running_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running lifetime value of each customer after each valid order."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders_with_revenue.select(
        "id",
        "customer_id",
        "created_on",
        F.date_trunc("hour", "created_on").alias("_hour"),
        F.coalesce("order_revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
    )
    # Split by hour of creation: the largest window group is one customer's
    # orders within one hour.
    run = sequences.running_totals(
        o, "customer_id", "_hour", ["created_on", "id"], "revenue", "order_seq", "running_value"
    )
    return run.select("id", "customer_id", "created_on", "order_seq", "running_value")


def rolling_28_day_revenue(spark: SparkSession, raw_dir: str, days: int = 28) -> DataFrame:
    """Valid orders and revenue over the trailing ``days`` calendar days, for
    every day with orders.

    Each day's totals are fanned out to the ``days`` days they count towards
    and summed there: an equi-aggregation over a table with one row per day,
    instead of a window with no partition. A target day is kept when it
    received its own (offset 0) contribution, i.e. it has orders itself.
    """
    o = OrderModel.from_raw(spark, raw_dir).valid_orders_with_revenue
    daily = o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("order_revenue").alias("_rev"),
    )
    spread = daily.select(
        "order_date", "_n", "_rev", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset")
    ).select(F.date_add("order_date", F.col("_offset")).alias("order_date"), "_n", "_rev", "_offset")
    window_sums = spread.groupBy("order_date").agg(
        F.sum("_n").alias("orders_28d"),
        round_half_up(F.sum("_rev"), 2).alias("revenue_28d"),
        F.min("_offset").alias("_nearest"),
    )
    return window_sums.filter(F.col("_nearest") == 0).drop("_nearest")


def item_co_purchase_pairs(spark: SparkSession, raw_dir: str, min_orders: int = 5) -> DataFrame:
    """Pairs of catalogue items found together in at least ``min_orders`` valid
    orders.

    Baskets are deduplicated to (order, item) first. An item in fewer than
    ``min_orders`` orders cannot be in a qualifying pair, so such items are
    removed before pairs are formed (exact pruning). Pairs are then formed by a
    self-join on the order, which AQE can split when one order is very large;
    the number of pairs per order is bounded by the catalogue.
    """
    m = OrderModel.from_raw(spark, raw_dir)
    orders = m.valid_orders.select(F.col("id").alias("order_id"))
    items = m.silver_items.select(F.col("id").alias("item_id"))
    # Checkpointed: the basket feeds the support count and both sides of the
    # pair join, so the lines are scanned and joined once.
    basket = cut_lineage(
        m.typed_lines.select("order_id", "item_id")
        .join(items, "item_id", "left_semi")
        .join(orders, "order_id", "left_semi")
        .dropDuplicates(["order_id", "item_id"])
    )
    frequent = basket.groupBy("item_id").agg(F.count(F.lit(1)).alias("_orders")).filter(
        F.col("_orders") >= min_orders
    )
    basket = basket.join(frequent.select("item_id"), "item_id", "left_semi")
    return frequent_pairs(basket, "order_id", "item_id", min_orders).withColumnRenamed("baskets", "orders_together")


def _value_band(revenue: Column) -> Column:
    band = F.when(revenue.isNull(), F.lit("none")).when(revenue < 0, F.lit("negative"))
    for bound in reversed(ORDER_VALUE_BANDS):
        band = band.when(revenue >= bound, F.lit(str(bound)))
    return band


def order_value_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders and revenue per order-value band."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders_with_revenue
    return o.groupBy(_value_band(F.col("order_revenue")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_revenue").alias("revenue"),
    )


def customer_order_history(spark: SparkSession, raw_dir: str, customer_id: int = 42) -> DataFrame:
    """All valid orders of one customer with revenue, type and coupon.

    The customer filter reaches the orders scan; revenue is computed only for
    lines of that customer's orders (a semi-join against a small key set).
    """
    m = OrderModel.from_raw(spark, raw_dir)
    orders = m.silver_orders.filter(F.col("customer_id") == customer_id)
    ids = orders.select(F.col("id").alias("order_id"))
    lines = m.typed_lines.join(ids, "order_id", "left_semi")
    revenue = priced_lines(lines, m.silver_items).groupBy("order_id").agg(F.sum("amount").alias("revenue"))
    joined = orders.join(revenue.withColumnRenamed("order_id", "id"), "id", "left")
    return joined.select("id", "order_date", "order_type", "coupon_amount", "revenue")


def delivery_days_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar days from dispatch to delivery of every valid order, with the
    state of its accepted address (NULL if none)."""
    m = OrderModel.from_raw(spark, raw_dir)
    a = m.silver_addresses.select(F.col("id").alias("address_id"), "state")
    o = m.valid_orders.join(a, "address_id", "left")
    return o.select("id", "state", F.datediff(F.to_date("delivery_time"), F.to_date("dispatch_time")).alias("delivery_days"))


def postal_code_coverage_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of accepted addresses per state that found a postal code."""
    a = OrderModel.from_raw(spark, raw_dir).silver_addresses
    agg = a.groupBy("state").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count("postal_code").alias("with_postal_code"),
    )
    return agg.withColumn("coverage", F.col("with_postal_code").cast("double") / F.col("addresses"))


def revenue_reconciliation_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Why product revenue exceeds monthly revenue: the revenue of lines whose
    order is not a valid order counts only in product KPIs.

    The first two totals are those of the KPI tables, the third is summed from
    the lines themselves, so a difference between gap and outside revenue shows a fault.
    """
    m = OrderModel.from_raw(spark, raw_dir)
    return revenue_gap(m.product_kpis, m.monthly_kpis, m.order_revenue, m.valid_orders)


def revenue_gap(products: DataFrame, months: DataFrame, revenue: DataFrame, valid: DataFrame) -> DataFrame:
    """One row: revenue of the product KPIs, of the monthly KPIs, of the orders in
    ``revenue`` that are not in ``valid``, and the difference of the first two."""
    money = "decimal(38,2)"
    outside = revenue.join(valid.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    parts = [
        products.agg(F.sum("total_item_revenue").cast(money).alias("amount")).withColumn("part", F.lit("product")),
        months.agg(F.sum("total_monthly_revenue").cast(money).alias("amount")).withColumn("part", F.lit("monthly")),
        outside.agg(F.sum("order_revenue").cast(money).alias("amount")).withColumn("part", F.lit("outside")),
    ]
    one = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = one.agg(
        *[F.max(F.when(F.col("part") == p, F.col("amount"))).alias(f"{p}_revenue") for p in ("product", "monthly", "outside")]
    )
    gap = F.coalesce("product_revenue", F.lit(0)) - F.coalesce("monthly_revenue", F.lit(0))
    return sums.withColumn("gap", gap.cast(money))


def address_duplicate_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accepted addresses identical after cleansing, grouped for merging.

    Groups are found by aggregating on the five cleansed columns (NULL equal
    to NULL) and joined back, so no pair of addresses is ever compared.
    """
    keys = ["house_number", "street", "city", "state", "postal_code"]
    a = OrderModel.from_raw(spark, raw_dir).silver_addresses.select("id", *keys)
    groups = (
        a.groupBy(*keys)
        .agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "group_id", "group_size")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return a.join(g, cond, "inner").select("id", "group_id", "group_size")


def customer_household_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers linked into households through shared ship-to addresses,
    followed transitively. household_id is the smallest customer id."""
    customers = read_raw(spark, raw_dir, "customers").select(F.col("id").alias("customerId"))
    addresses = read_raw(spark, raw_dir, "addresses").select(F.col("id").alias("addressId"))
    edges = (
        read_raw(spark, raw_dir, "order_headers")
        .select("customerId", "addressId")
        .join(customers, "customerId", "left_semi")
        .join(addresses, "addressId", "left_semi")
    )
    comp = graph.bipartite_components(edges, "customerId", "addressId")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return comp.join(sizes, "component").select(
        F.col("customerId").alias("customer_id"),
        F.col("component").alias("household_id"),
        "household_size",
    )


def delivery_time_trend_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipped valid orders and mean delivery days (exact, half-up to 1 dp) per
    state and month of order, to see whether slow regions improve."""
    d = OrderModel.from_raw(spark, raw_dir).delivery_days
    agg = d.groupBy("state", month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivery_days").alias("_days"),
    )
    return agg.select("state", "order_month", "orders", mean_half_up("_days", "orders", 1).alias("avg_delivery_days"))


def coupon_cost_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coupons granted per month against the revenue of the same valid orders,
    to price the VIP programme. coupon_share_pct is NULL when the month's
    revenue is NULL or 0."""
    o = OrderModel.from_raw(spark, raw_dir).orders_with_revenue
    agg = o.groupBy(month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("coupon_amount") > 0).alias("coupon_orders"),
        F.sum("coupon_amount").alias("coupons"),
        round_half_up(F.sum("order_revenue"), 2).alias("revenue"),
    )
    share = F.when(
        F.col("revenue").isNotNull() & (F.col("revenue") != 0),
        F.col("coupons").cast("double") / F.col("revenue").cast("double") * 100,
    )
    return agg.withColumn("coupon_share_pct", share)


def customer_address_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose orders ship to more than one known address, with their
    order count and number of distinct addresses (all orders, valid or not;
    unknown customers and addresses are ignored)."""
    customers = read_raw(spark, raw_dir, "customers").select(F.col("id").alias("customerId"))
    addresses = read_raw(spark, raw_dir, "addresses").select(F.col("id").alias("addressId"))
    orders = (
        read_raw(spark, raw_dir, "order_headers")
        .join(customers, "customerId", "left_semi")
        .join(addresses, "addressId", "left_semi")
    )
    agg = orders.groupBy(F.col("customerId").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("addressId").alias("distinct_addresses"),
    )
    return agg.filter(F.col("distinct_addresses") > 1)


# The crop is the word right before "seeds" in an item name, e.g. 'Ruby
# Spinach Seeds - Seed Packet' -> 'spinach'.
CROP_PATTERN = r"(?i)([a-z]+) seeds"


def crop_of(name: Column) -> Column:
    """Lower-case crop named in an item name; NULL when none is named."""
    crop = F.lower(F.regexp_extract(name, CROP_PATTERN, 1))
    return F.when(crop != "", crop)


def crop_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units per crop and calendar month of valid orders, with the month's
    share of the crop's units, to plan seed stock by season.

    The catalogue has no crop column, so the crop is read from the item name
    with a built-in regular expression; items naming none form one NULL crop.
    """
    m = OrderModel.from_raw(spark, raw_dir)
    items = m.silver_items.select(F.col("id").alias("item_id"), crop_of(F.col("item_name")).alias("crop"))
    orders = m.valid_orders.select(F.col("id").alias("order_id"), F.month("order_date").alias("month"))
    units = (
        m.typed_lines.join(items, "item_id", "inner")
        .join(orders, "order_id", "inner")
        .groupBy("crop", "month")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units").isNotNull())
    )
    total = F.sum("units").over(Window.partitionBy("crop"))
    share = F.when(total != 0, F.col("units").cast("double") / total.cast("double"))
    return units.select("crop", "month", "units", share.alias("share"))


def order_fulfilment_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders created, dispatched, delivered and valid per month of creation,
    over every order (NULL creation time is one NULL month), to watch the
    shipping backlog."""
    o = cleanse.conform_orders(read_raw(spark, raw_dir, "order_headers"))
    agg = o.groupBy(month_key("created_on").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("dispatch_time").alias("dispatched"),
        F.count("delivery_time").alias("delivered"),
        F.count_if(~quality.order_is_invalid()).alias("valid_orders"),
    )
    return agg.withColumn("delivered_share", F.col("delivered").cast("double") / F.col("orders"))
