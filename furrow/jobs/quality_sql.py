"""The data-quality reports restated in DuckDB SQL, over the raw exports
registered as views under their table names. The tests compare each report in
:mod:`furrow.jobs.quality` with its statement."""

from __future__ import annotations

from furrow.jobs.layers_sql import SILVER_CTES
from furrow.sources.schemas import RAW_SCHEMAS
from pyspark.sql.types import StringType

DUPLICATE_ORDER_LINES_REPORT_SQL = """
SELECT OrderId AS order_id, ItemId AS item_id, count(*) AS line_count,
       count(*) - (count(DISTINCT Quantity) + max(CASE WHEN Quantity IS NULL THEN 1 ELSE 0 END)) AS exact_copies,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM order_details GROUP BY 1, 2 HAVING count(*) >= 2"""


def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            c = f'"{f.name}"'
            blank = (
                f"count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\r\\n]*$'))"
                if isinstance(f.dataType, StringType)
                else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {blank} AS blank_count, "
                f"count(DISTINCT {c}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_NULL_PROFILE_SQL = _profile_sql()

DLQ_REASON_BREAKDOWN_SQL = SILVER_CTES + """
, r AS (
    SELECT 'address' AS entity, 'no_house_number' AS reason, count(*) FILTER (WHERE house_number IS NULL) AS rows FROM addr_flagged
    UNION ALL SELECT 'address', 'bad_street_characters',
           count(*) FILTER (WHERE regexp_matches(street, '[^a-zA-Z0-9 .,\\-]')) FROM addr_flagged
    UNION ALL SELECT 'address', 'no_city', count(*) FILTER (WHERE city IS NULL) FROM addr_flagged
    UNION ALL SELECT 'order', 'missing_time',
           count(*) FILTER (WHERE createdOn IS NULL OR deliveryDate IS NULL OR deliveredOn IS NULL) FROM order_headers
    UNION ALL SELECT 'order', 'dispatched_before_created', count(*) FILTER (WHERE deliveryDate < createdOn) FROM order_headers
    UNION ALL SELECT 'order', 'delivered_before_dispatched', count(*) FILTER (WHERE deliveredOn < deliveryDate) FROM order_headers)
SELECT * FROM r WHERE rows > 0"""

ORPHAN_ORDERS_SQL = """
SELECT o.id, o.customerId AS customer_id, o.addressId AS address_id,
       (o.customerId IS NULL OR o.customerId IN (0, -1) OR o.customerId NOT IN (SELECT id FROM customers)) AS missing_customer,
       (o.addressId IS NULL OR o.addressId IN (0, -1) OR o.addressId NOT IN (SELECT id FROM addresses)) AS missing_address
FROM order_headers o
WHERE o.customerId IS NULL OR o.customerId IN (0, -1) OR o.customerId NOT IN (SELECT id FROM customers)
   OR o.addressId IS NULL OR o.addressId IN (0, -1) OR o.addressId NOT IN (SELECT id FROM addresses)"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT id, createdOn AS created_on,
       coalesce(createdOn <= deliveryDate AND deliveryDate <= deliveredOn, false) AS is_valid
FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.OrderId = o.id)"""

UNKNOWN_ITEM_LINES_SQL = """
SELECT ItemId AS item_id, count(*) AS line_count, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT OrderId) AS order_count
FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = d.ItemId)
GROUP BY 1"""

KPI_CROSS_CHECK_SQL = SILVER_CTES + """
, c AS (
    SELECT 'orders' AS check_name, (SELECT CAST(sum(total_lifetime_orders) AS BIGINT) FROM customer_kpis) AS left_value,
           (SELECT CAST(sum(total_monthly_orders) AS BIGINT) FROM monthly_kpis) AS right_value
    UNION ALL SELECT 'coupons', (SELECT CAST(sum(total_coupons_received) AS BIGINT) FROM customer_kpis),
           (SELECT CAST(sum(total_monthly_coupons_issued) AS BIGINT) FROM monthly_kpis)
    UNION ALL SELECT 'valid_orders', (SELECT count(*) FROM silver_orders),
           (SELECT CAST(sum(total_monthly_orders) AS BIGINT) FROM monthly_kpis)
    UNION ALL SELECT 'units', (SELECT CAST(sum(total_units_sold) AS BIGINT) FROM product_kpis),
           (SELECT CAST(sum(quantity) AS BIGINT) FROM order_lines WHERE item_id IN (SELECT id FROM silver_items)))
SELECT check_name, left_value, right_value, coalesce(left_value = right_value, false) AS passed FROM c"""

QUARANTINE_BALANCE_CHECK_SQL = SILVER_CTES + """
, c AS (
    SELECT 'addresses' AS entity, (SELECT count(*) FROM addresses) AS input_rows,
           (SELECT count(*) FROM addr_flagged WHERE NOT is_invalid) AS valid_rows,
           (SELECT count(*) FROM addr_flagged WHERE is_invalid) AS rejected_rows
    UNION ALL SELECT 'orders', (SELECT count(*) FROM order_headers),
           (SELECT count(*) FROM silver_orders), (SELECT count(*) FROM dlq_orders))
SELECT *, input_rows = valid_rows + rejected_rows AS balanced FROM c"""

DLQ_MONTHLY_TREND_SQL = """
SELECT strftime(createdOn, '%Y-%m') AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE NOT coalesce(createdOn <= deliveryDate AND deliveryDate <= deliveredOn, false)) AS rejected,
       CAST(count(*) FILTER (WHERE NOT coalesce(createdOn <= deliveryDate AND deliveryDate <= deliveredOn, false)) AS DOUBLE)
           / count(*) AS rejected_share
FROM order_headers GROUP BY 1"""

BRONZE_ORDERS_CHANGE_LOG_SQL = """
SELECT u.id,
       CASE WHEN h.id IS NULL THEN 'new'
            WHEN len(list_filter([
                CASE WHEN u.addressId IS DISTINCT FROM h.addressId THEN 'addressId' END,
                CASE WHEN u.createdOn IS DISTINCT FROM h.createdOn THEN 'createdOn' END,
                CASE WHEN u.customerId IS DISTINCT FROM h.customerId THEN 'customerId' END,
                CASE WHEN u.deliveredOn IS DISTINCT FROM h.deliveredOn THEN 'deliveredOn' END,
                CASE WHEN u.deliveryDate IS DISTINCT FROM h.deliveryDate THEN 'deliveryDate' END],
                lambda x: x IS NOT NULL)) = 0 THEN 'unchanged'
            ELSE 'changed' END AS change_kind,
       CASE WHEN h.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
                CASE WHEN u.addressId IS DISTINCT FROM h.addressId THEN 'addressId' END,
                CASE WHEN u.createdOn IS DISTINCT FROM h.createdOn THEN 'createdOn' END,
                CASE WHEN u.customerId IS DISTINCT FROM h.customerId THEN 'customerId' END,
                CASE WHEN u.deliveredOn IS DISTINCT FROM h.deliveredOn THEN 'deliveredOn' END,
                CASE WHEN u.deliveryDate IS DISTINCT FROM h.deliveryDate THEN 'deliveryDate' END],
                lambda x: x IS NOT NULL) END AS changed_columns
FROM order_updates u LEFT JOIN order_headers h ON u.id = h.id"""
