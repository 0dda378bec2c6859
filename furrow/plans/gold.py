"""Silver -> the four gold KPI tables."""

from __future__ import annotations

from furrow.operators import kpis
from furrow.session import cut_lineage, run_together
from furrow.sources.lake import Lake

GOLD_OUTPUTS = [
    ("gold.customer_kpis", "gold", "customer_kpis"),
    ("gold.regional_kpis", "gold", "regional_kpis"),
    ("gold.product_kpis", "gold", "product_kpis"),
    ("gold.monthly_kpis", "gold", "monthly_kpis"),
]


def gold_build(lake: Lake) -> list[tuple[str, str, str]]:
    """Compute and write the KPI tables from stored silver tables.

    Orders are joined to their revenue once and checkpointed to the shared folder,
    so that the customer and monthly KPIs neither add up the lines nor join them again.
    """
    orders = lake.read("silver", "orders")
    lines = lake.read("silver", "order_details")
    items = lake.read("silver", "items")
    addresses = lake.read("silver", "addresses")
    with_revenue = kpis.orders_with_revenue(orders, kpis.order_revenue(lines, items))
    sold = cut_lineage(with_revenue.select("id", "customer_id", "order_date", "order_revenue", "coupon_amount"))
    # The four tables are independent: their jobs run side by side.
    run_together(
        lambda: lake.overwrite(kpis.customer_kpis(sold), "gold", "customer_kpis"),
        lambda: lake.overwrite(kpis.regional_kpis(orders, addresses), "gold", "regional_kpis"),
        lambda: lake.overwrite(kpis.product_kpis(lines, items, consolidated=True), "gold", "product_kpis"),
        lambda: lake.overwrite(kpis.monthly_kpis(sold), "gold", "monthly_kpis"),
    )
    return GOLD_OUTPUTS
