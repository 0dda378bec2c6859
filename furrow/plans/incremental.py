"""Refresh silver orders and gold KPIs after an orders extract, recomputing
only what it touches.

An extract changes a few months and customers out of many. The months and
customers touched (through the new rows and the rows they replace) are found
before the upsert; the extract is upserted into bronze orders once; only the
extract's orders are judged and enriched again, replacing their rows in silver
and dead-letter orders; and only the touched months of the monthly KPIs and
the touched customers of the customer KPIs are recomputed from silver. Every
other stored row is kept as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import month_key
from furrow.operators import kpis, quality
from furrow.plans.bronze import upsert_orders
from furrow.plans.model import flag_orders
from furrow.session import cut_lineage, run_together
from furrow.sources.lake import Lake


def _replaced(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``before`` whose id the batch replaces."""
    return before.join(batch.select("id"), "id", "left_semi")


def touched_months(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Months ('yyyy-MM' of creation) of the batch rows and of the rows they
    replace; a corrected creation time touches both its old and new month."""
    month = month_key("createdOn").alias("order_month")
    old = _replaced(before.select("id", month), batch).select("order_month")
    new = batch.select(month)
    return old.unionByName(new).filter(F.col("order_month").isNotNull()).distinct()


def touched_customers(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Customer ids of the batch rows and of the rows they replace; NULL is a
    customer of its own, as in the customer KPIs."""
    old = _replaced(before, batch).select(F.col("customerId").alias("customer_id"))
    new = batch.select(F.col("customerId").alias("customer_id"))
    return old.unionByName(new).distinct()


def refresh_silver_orders(lake: Lake, batch: DataFrame) -> None:
    """Judge and enrich the extract's orders and replace their rows in silver
    and dead-letter orders (an order may move from one to the other)."""
    flagged = flag_orders(batch, lake.read("silver", "addresses"), lake.read("silver", "customers")).persist()
    try:
        valid, rejected = quality.quarantine(flagged)
        run_together(
            lambda: lake.replace_keys(batch, valid, "silver", "orders", ["id"]),
            lambda: lake.replace_keys(batch, rejected, "dlq", "orders", ["id"]),
        )
    finally:
        flagged.unpersist()


def _revenue_of(lake: Lake, orders: DataFrame) -> DataFrame:
    """Revenue of the given orders. Spark leaves out the lines of others first if the ids are few enough to broadcast;
    else it adds up the lines where they are read, and shuffles only the totals."""
    ids = orders.select(F.col("id").alias("order_id"))
    revenue = kpis.order_revenue(lake.read("silver", "order_details"), lake.read("silver", "items"))
    return revenue.join(ids, "order_id", "left_semi")


def refresh_monthly(lake: Lake, months: DataFrame) -> None:
    """Recompute the given months of gold monthly KPIs from silver orders; a
    month left with no valid order disappears."""
    days = months.select(F.to_date(F.concat("order_month", F.lit("-01"))).alias("order_date"))
    stored = lake.read("silver", "orders", lake.parts_of(days, "silver", "orders"))
    # Months are few at any size; Spark doesn't know that and would shuffle the orders by month.
    orders = stored.join(F.broadcast(months), month_key("order_date") == F.col("order_month"), "left_semi")
    fresh = kpis.monthly_kpis(orders, _revenue_of(lake, orders))
    lake.replace_keys(months, fresh, "gold", "monthly_kpis", ["order_month"])


def refresh_customers(lake: Lake, customers: DataFrame) -> None:
    """Recompute the given customers of gold customer KPIs from silver orders;
    a customer left with no valid order disappears."""
    touched = customers.select(F.col("customer_id").alias("_touched"))
    orders = lake.read("silver", "orders").join(touched, F.col("customer_id").eqNullSafe(F.col("_touched")), "left_semi")
    fresh = kpis.customer_kpis(orders, _revenue_of(lake, orders))
    lake.replace_keys(customers, fresh, "gold", "customer_kpis", ["customer_id"])


def apply_orders_extract(lake: Lake, batch: DataFrame) -> None:
    """Upsert an orders extract into bronze, replace its orders in silver and
    dead-letter orders, and refresh the monthly and customer KPIs it touches.

    The touched sets are checkpointed before the upsert (they describe bronze
    as it was); both KPI refreshes then run side by side. Enrichment uses the
    stored silver addresses, customers, items and order lines.
    """
    before = lake.read("bronze", "orders")
    months = cut_lineage(touched_months(before, batch))
    customers = cut_lineage(touched_customers(before, batch))
    upsert_orders(lake, batch)
    refresh_silver_orders(lake, batch)
    run_together(lambda: refresh_monthly(lake, months), lambda: refresh_customers(lake, customers))


def refresh_monthly_kpis(lake: Lake, batch: DataFrame) -> None:
    """Upsert ``batch`` into bronze orders, replace its orders in silver and
    dead-letter orders, and rewrite gold monthly KPIs, recomputing only the
    months it touches."""
    before = lake.read("bronze", "orders")
    months = cut_lineage(touched_months(before, batch))
    upsert_orders(lake, batch)
    refresh_silver_orders(lake, batch)
    refresh_monthly(lake, months)
