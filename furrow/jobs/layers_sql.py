"""The silver, dead-letter and gold tables restated in DuckDB SQL.

These statements run over the raw exports registered as views under their
table names and state what each job in :mod:`furrow.jobs.layers` returns. The
tests compare every job with its statement. DuckDB has no ``initcap``, so title
case is spelled out word by word.
"""

from __future__ import annotations

# Shared CTEs: every silver and gold table as DuckDB computes it. ``{orders}``
# names the orders relation (the raw export, or bronze orders after an upsert).
_SILVER_CTES_TEMPLATE = r"""
WITH addr_clean AS (
    SELECT
        id,
        list_aggr(list_transform(string_split(lower(trim(regexp_replace(
            regexp_replace(city, '[^a-zA-Z \-]', ' ', 'g'), '\s+', ' ', 'g'))), ' '),
            lambda w: upper(w[1:1]) || w[2:]), 'string_agg', ' ') AS city,
        list_aggr(list_transform(string_split(lower(trim(regexp_replace(
            regexp_replace(state, '[^a-zA-Z \-]', ' ', 'g'), '\s+', ' ', 'g'))), ' '),
            lambda w: upper(w[1:1]) || w[2:]), 'string_agg', ' ') AS state,
        upper(trim(regexp_replace(country, '\s+', ' ', 'g'))) AS country,
        createdOn AS created_on,
        TRY_CAST(NULLIF(regexp_extract(addressline, '^[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS house_number,
        list_aggr(list_transform(string_split(lower(trim(regexp_replace(
            regexp_replace(addressline, '^[^0-9]*[0-9]+[ \t.,]*', ''), '\s+', ' ', 'g'))), ' '),
            lambda w: upper(w[1:1]) || w[2:]), 'string_agg', ' ') AS street
    FROM addresses
),
zip_lookup AS (
    SELECT regexp_replace(lower(city), '[^a-z]', '', 'g') AS city_key,
           regexp_replace(lower(state_name), '[^a-z]', '', 'g') AS state_key,
           min(zip) AS postal_code
    FROM zip_codes
    WHERE city IS NOT NULL AND state_name IS NOT NULL
    GROUP BY 1, 2
),
addr_flagged AS (
    SELECT a.id, a.city, a.state, a.country, a.created_on, a.house_number, a.street, z.postal_code,
           (a.house_number IS NULL
            OR coalesce(regexp_matches(a.street, '[^a-zA-Z0-9 .,\-]'), false)
            OR a.city IS NULL) AS is_invalid
    FROM addr_clean a
    LEFT JOIN zip_lookup z
      ON regexp_replace(lower(a.city), '[^a-z]', '', 'g') = z.city_key
     AND regexp_replace(lower(a.state), '[^a-z]', '', 'g') = z.state_key
),
silver_addresses AS (
    SELECT id, city, state, country, created_on, house_number, street, postal_code
    FROM addr_flagged WHERE NOT is_invalid
),
silver_customers AS (
    SELECT id, type AS customer_kind,
           CASE WHEN coalesce(contains(lower(type), 'affiliate'), false) THEN 'regular' ELSE status END AS customer_type,
           CreatedOn AS created_on
    FROM customers
),
silver_items AS (
    SELECT id, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
           Descriptions AS item_name, Codes AS description
    FROM products
),
order_lines AS (
    SELECT OrderId AS order_id, ItemId AS item_id, CAST(sum(Quantity) AS BIGINT) AS quantity
    FROM order_details GROUP BY 1, 2
),
orders_flagged AS (
    SELECT o.id, o.customerId AS customer_id, o.addressId AS address_id,
           CASE WHEN lower(sa.city) IN (
               'albany', 'annapolis', 'atlanta', 'augusta', 'austin', 'baton rouge',
               'bismarck', 'boise', 'boston', 'carson city', 'charleston', 'cheyenne',
               'columbia', 'columbus', 'concord', 'denver', 'des moines', 'dover',
               'frankfort', 'harrisburg', 'hartford', 'helena', 'honolulu', 'indianapolis',
               'jackson', 'jefferson city', 'juneau', 'lansing', 'lincoln', 'little rock',
               'madison', 'montgomery', 'montpelier', 'nashville', 'oklahoma city',
               'olympia', 'phoenix', 'pierre', 'providence', 'raleigh', 'richmond',
               'sacramento', 'salem', 'salt lake city', 'santa fe', 'springfield',
               'st paul', 'tallahassee', 'topeka', 'trenton', 'washington')
                THEN 'Metropolitan' ELSE 'Regional' END AS order_type,
           CAST(o.createdOn AS DATE) AS order_date,
           o.deliveryDate AS dispatch_time,
           o.deliveredOn AS delivery_time,
           o.createdOn AS created_on,
           sc.customer_type,
           NOT (o.createdOn IS NOT NULL AND o.deliveryDate IS NOT NULL AND o.deliveredOn IS NOT NULL
                AND o.createdOn <= o.deliveryDate AND o.deliveryDate <= o.deliveredOn) AS is_invalid
    FROM {orders} o
    LEFT JOIN silver_addresses sa ON o.addressId = sa.id
    LEFT JOIN silver_customers sc ON o.customerId = sc.id
),
orders_enriched AS (
    SELECT id, customer_id, address_id, order_type, order_date, dispatch_time, delivery_time,
           CAST(CASE WHEN lower(customer_type) = 'vip' AND order_type = 'Metropolitan' THEN 5 ELSE 0 END AS BIGINT)
               AS coupon_amount,
           created_on, is_invalid
    FROM orders_flagged
),
silver_orders AS (
    SELECT id, customer_id, address_id, order_type, order_date, dispatch_time, delivery_time, coupon_amount, created_on
    FROM orders_enriched WHERE NOT is_invalid
),
dlq_orders AS (
    SELECT id, customer_id, address_id, order_type, order_date, dispatch_time, delivery_time, coupon_amount, created_on
    FROM orders_enriched WHERE is_invalid
),
priced_lines AS (
    SELECT l.order_id, l.item_id, l.quantity, i.item_name, i.price, l.quantity * i.price AS amount
    FROM order_lines l JOIN silver_items i ON l.item_id = i.id
),
order_revenue AS (
    SELECT order_id, CAST(sum(amount) AS DECIMAL(38,2)) AS order_revenue FROM priced_lines GROUP BY 1
),
orders_rev AS (
    SELECT o.*, r.order_revenue FROM silver_orders o LEFT JOIN order_revenue r ON o.id = r.order_id
),
customer_kpis AS (
    SELECT customer_id,
           count(id) AS total_lifetime_orders,
           CAST(round(sum(order_revenue), 2) AS DECIMAL(38,2)) AS total_lifetime_value,
           CAST(sum(coupon_amount) AS BIGINT) AS total_coupons_received
    FROM orders_rev GROUP BY 1
),
customer_kpis_tiered AS (
    SELECT *, CASE WHEN total_lifetime_value >= 3000000 THEN 'Platinum ($3M+)'
                   WHEN total_lifetime_value >= 2000000 THEN 'Gold ($2M - $3M)'
                   WHEN total_lifetime_value >= 1000000 THEN 'Silver ($1M - $2M)'
                   ELSE 'Bronze (<$1M)' END AS value_tier
    FROM customer_kpis
),
delivery AS (
    SELECT o.id, o.customer_id, o.order_date, a.state,
           CAST(date_diff('day', CAST(o.dispatch_time AS DATE), CAST(o.delivery_time AS DATE)) AS INTEGER) AS delivery_days
    FROM silver_orders o JOIN silver_addresses a ON o.address_id = a.id
),
regional_kpis AS (
    SELECT state, count(*) AS total_orders_shipped,
           CAST(sign(sum(delivery_days)) * ((abs(sum(delivery_days)) * 20 + count(*)) // (2 * count(*))) AS DOUBLE) / 10
               AS avg_delivery_time_days
    FROM delivery GROUP BY 1
),
product_kpis AS (
    SELECT item_id AS id, item_name,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold,
           CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_item_revenue,
           count(DISTINCT order_id) AS unique_orders_containing_item
    FROM priced_lines GROUP BY 1, 2
),
monthly_kpis AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month,
           count(id) AS total_monthly_orders,
           CAST(round(sum(order_revenue), 2) AS DECIMAL(38,2)) AS total_monthly_revenue,
           CAST(sum(coupon_amount) AS BIGINT) AS total_monthly_coupons_issued
    FROM orders_rev GROUP BY 1
)
"""



def silver_ctes(orders: str = "order_headers") -> str:
    """The shared CTEs with ``orders`` as the orders relation."""
    return _SILVER_CTES_TEMPLATE.replace("{orders}", orders)


SILVER_CTES = silver_ctes()

ADDRESS_LINE_PARSE_SQL = SILVER_CTES + "SELECT id, house_number, street FROM addr_clean"
PLACE_NAME_NORMALIZE_SQL = SILVER_CTES + "SELECT id, city, state, country FROM addr_clean"
ZIP_LOOKUP_DEDUP_SQL = SILVER_CTES + "SELECT city_key, state_key, postal_code FROM zip_lookup"
POSTAL_CODE_ENRICHMENT_SQL = SILVER_CTES + "SELECT id, postal_code FROM addr_flagged"
SILVER_ADDRESSES_SQL = SILVER_CTES + "SELECT * FROM silver_addresses"
DLQ_ADDRESSES_SQL = SILVER_CTES + "SELECT * FROM addr_flagged WHERE is_invalid"
ADDRESS_ROUTING_SUMMARY_SQL = SILVER_CTES + """
SELECT count(*) AS processed, count(*) FILTER (WHERE NOT is_invalid) AS valid,
       count(*) FILTER (WHERE is_invalid) AS rejected
FROM addr_flagged"""
SILVER_CUSTOMERS_SQL = SILVER_CTES + "SELECT * FROM silver_customers"
SILVER_ITEMS_SQL = SILVER_CTES + "SELECT * FROM silver_items"
ORDER_VALIDATION_FLAGS_SQL = SILVER_CTES + "SELECT id, is_invalid FROM orders_enriched"
ORDER_TYPE_CLASSIFICATION_SQL = SILVER_CTES + "SELECT id, order_type FROM orders_enriched"
ORDER_COUPONS_SQL = SILVER_CTES + "SELECT id, coupon_amount FROM orders_enriched"
SILVER_ORDERS_SQL = SILVER_CTES + "SELECT * FROM silver_orders"
DLQ_ORDERS_SQL = SILVER_CTES + "SELECT * FROM dlq_orders"
ORDER_REVENUE_SQL = SILVER_CTES + "SELECT * FROM order_revenue"
CUSTOMER_KPIS_SQL = SILVER_CTES + "SELECT * FROM customer_kpis_tiered"
REGIONAL_KPIS_SQL = SILVER_CTES + "SELECT * FROM regional_kpis"
PRODUCT_KPIS_SQL = SILVER_CTES + "SELECT * FROM product_kpis"
MONTHLY_KPIS_SQL = SILVER_CTES + "SELECT * FROM monthly_kpis"
AFFILIATE_CUSTOMERS_PREVIEW_SQL = "SELECT * FROM customers WHERE type = 'affiliate'"
