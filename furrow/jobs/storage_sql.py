"""What the lake-writing jobs store, restated in DuckDB SQL over the raw
exports registered as views under their table names. The tests compare each
job in :mod:`furrow.jobs.storage` with its statement."""

from __future__ import annotations

from furrow.jobs.layers_sql import silver_ctes

# Bronze orders after upserting order_updates into order_headers.
MERGED_ORDERS = (
    "(SELECT * FROM order_updates UNION ALL "
    "SELECT * FROM order_headers WHERE id NOT IN (SELECT id FROM order_updates))"
)

BRONZE_INGEST_SQL = """
SELECT 'Customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'Addresses', count(*) FROM addresses
UNION ALL SELECT 'Items', count(*) FROM products
UNION ALL SELECT 'Orders', count(*) FROM order_headers
UNION ALL SELECT 'Order Details', count(*) FROM order_details"""

BRONZE_ORDERS_UPSERT_SQL = "SELECT * FROM " + MERGED_ORDERS

BRONZE_ORDER_LINES_REPLACE_SQL = "SELECT * FROM order_details"

REGISTER_BRONZE_TABLES_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'items', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM order_headers
UNION ALL SELECT 'order_details', count(*) FROM order_details"""

_SILVER_COUNTS = """
SELECT 'silver.addresses' AS table_name, count(*) AS row_count FROM silver_addresses
UNION ALL SELECT 'silver.customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver.items', count(*) FROM silver_items
UNION ALL SELECT 'silver.order_details', count(*) FROM order_lines
UNION ALL SELECT 'silver.orders', count(*) FROM silver_orders
UNION ALL SELECT 'dlq.addresses', count(*) FROM addr_flagged WHERE is_invalid
UNION ALL SELECT 'dlq.orders', count(*) FROM dlq_orders"""

_GOLD_COUNTS = """
SELECT 'gold.customer_kpis' AS table_name, count(*) AS row_count FROM customer_kpis
UNION ALL SELECT 'gold.regional_kpis', count(*) FROM regional_kpis
UNION ALL SELECT 'gold.product_kpis', count(*) FROM product_kpis
UNION ALL SELECT 'gold.monthly_kpis', count(*) FROM monthly_kpis"""

SILVER_BUILD_SQL = silver_ctes() + _SILVER_COUNTS

GOLD_BUILD_SQL = silver_ctes() + _GOLD_COUNTS

NIGHTLY_REFRESH_SQL = silver_ctes(MERGED_ORDERS) + """
SELECT 'bronze.customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'bronze.addresses', count(*) FROM addresses
UNION ALL SELECT 'bronze.items', count(*) FROM products
UNION ALL SELECT 'bronze.orders', count(*) FROM """ + MERGED_ORDERS + """ m
UNION ALL SELECT 'bronze.order_details', count(*) FROM order_details
UNION ALL SELECT 'bronze.logs', 5
UNION ALL """ + _SILVER_COUNTS.strip() + "\nUNION ALL " + _GOLD_COUNTS.strip()

INCREMENTAL_MONTHLY_KPIS_SQL = silver_ctes(MERGED_ORDERS) + "SELECT * FROM monthly_kpis"

SCHEMA_EVOLVING_OVERWRITE_SQL = """
SELECT id, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, Descriptions AS item_name,
       CAST(NULL AS VARCHAR) AS description,
       CASE WHEN TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) >= 100 THEN 'bulk'
            WHEN TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) IS NOT NULL THEN 'retail' END AS price_band
FROM products"""

INCREMENTAL_CUSTOMER_KPIS_SQL = silver_ctes(MERGED_ORDERS) + "SELECT * FROM customer_kpis_tiered"
