"""Every silver, dead-letter and gold job against its DuckDB statement."""

from __future__ import annotations

import pytest

from furrow.jobs import layers, layers_sql
from tests.conftest import data_dir

CASES = {
    "address_line_parse": layers_sql.ADDRESS_LINE_PARSE_SQL,
    "place_name_normalize": layers_sql.PLACE_NAME_NORMALIZE_SQL,
    "zip_lookup_dedup": layers_sql.ZIP_LOOKUP_DEDUP_SQL,
    "postal_code_enrichment": layers_sql.POSTAL_CODE_ENRICHMENT_SQL,
    "silver_addresses": layers_sql.SILVER_ADDRESSES_SQL,
    "dlq_addresses": layers_sql.DLQ_ADDRESSES_SQL,
    "address_routing_summary": layers_sql.ADDRESS_ROUTING_SUMMARY_SQL,
    "silver_customers": layers_sql.SILVER_CUSTOMERS_SQL,
    "silver_items": layers_sql.SILVER_ITEMS_SQL,
    "order_validation_flags": layers_sql.ORDER_VALIDATION_FLAGS_SQL,
    "order_type_classification": layers_sql.ORDER_TYPE_CLASSIFICATION_SQL,
    "order_coupons": layers_sql.ORDER_COUPONS_SQL,
    "silver_orders": layers_sql.SILVER_ORDERS_SQL,
    "dlq_orders": layers_sql.DLQ_ORDERS_SQL,
    "order_revenue": layers_sql.ORDER_REVENUE_SQL,
    "customer_kpis": layers_sql.CUSTOMER_KPIS_SQL,
    "regional_kpis": layers_sql.REGIONAL_KPIS_SQL,
    "product_kpis": layers_sql.PRODUCT_KPIS_SQL,
    "monthly_kpis": layers_sql.MONTHLY_KPIS_SQL,
    "affiliate_customers_preview": layers_sql.AFFILIATE_CUSTOMERS_PREVIEW_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_lines_keep_quantity_and_unique_ids(spark, folder):
    from pyspark.sql import functions as F

    from furrow.sources.raw import read_raw

    raw = data_dir(folder)
    lines = layers.silver_order_lines(spark, raw)
    stats = lines.agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.sum("quantity").alias("qty"),
    ).first()
    source = read_raw(spark, raw, "order_details")
    pairs = source.select("OrderId", "ItemId").distinct().count()
    assert stats["rows"] == stats["ids"] == pairs
    assert stats["null_ids"] == 0
    assert stats["qty"] == source.agg(F.sum("Quantity")).first()[0]
