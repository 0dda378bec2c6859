"""Cheap estimates at full scale: distinct counts, heavy hitters and quantiles
from mergeable sketches.

Each is a single aggregation whose per-partition sketches merge after the
shuffle, so memory per group is fixed however many rows a hot month, state or
item holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions import month_key
from furrow.plans.model import OrderModel
from furrow.sources.raw import read_raw

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is 5 sigma.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: up to this many items tracked (error ~3.5/size of N).
HEAVY_HITTER_TRACKED = 16_384


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month of valid orders."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders
    return o.groupBy(month_key("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_item_heavy_hitters(
    spark: SparkSession, raw_dir: str, report_share: float = 0.01, ignore_share: float = 0.005
) -> DataFrame:
    """Items on at least ``report_share`` of raw order lines, with their share.

    A frequent-items sketch tracks candidate items per partition and merges;
    the total line count is exact and cheap. An item is reported when its
    estimated share reaches the midpoint of ``ignore_share`` and
    ``report_share``, which the sketch's error bound keeps on the right side
    of both limits.
    """
    lines = read_raw(spark, raw_dir, "order_details").filter(F.col("ItemId").isNotNull())
    k = int(1 / ignore_share) * 2
    cut = (report_share + ignore_share) / 2
    summary = lines.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(ItemId, {k}, {HEAVY_HITTER_TRACKED})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("t"))
    shares = items.select(
        F.col("t.item").cast("bigint").alias("item_id"),
        (F.col("t.count") / F.col("_n")).cast("double").alias("line_share"),
    )
    return shares.filter(F.col("line_share") >= cut)


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per month."""
    o = OrderModel.from_raw(spark, raw_dir).valid_orders_with_revenue.filter(F.col("order_revenue").isNotNull())
    q = o.groupBy(month_key("order_date").alias("order_month")).agg(
        F.percentile_approx("order_revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q")
    )
    money = "decimal(38,2)"
    return q.select(
        "order_month",
        F.col("_q")[0].cast(money).alias("p50"),
        F.col("_q")[1].cast(money).alias("p90"),
        F.col("_q")[2].cast(money).alias("p99"),
    )


def approx_delivery_days_percentiles_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and approximate median and 90th percentile of delivery days per
    state, over valid orders shipped to accepted addresses."""
    d = OrderModel.from_raw(spark, raw_dir).delivery_days
    q = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "state",
        "orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )
