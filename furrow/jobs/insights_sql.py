"""The results of :mod:`furrow.jobs.insights` restated in DuckDB SQL, as far as they are exact."""

from furrow.jobs.layers_sql import SILVER_CTES

# Exact counts, which the estimates must come close to.
DISTINCT_CUSTOMERS_ANY_PERIOD_EXACT_SQL = (
    SILVER_CTES
    + """
, months AS (SELECT DISTINCT strftime(order_date, '%Y-%m') AS m FROM silver_orders)
SELECT f.m AS from_month, t.m AS to_month,
       (SELECT count(DISTINCT customer_id) FROM silver_orders WHERE strftime(order_date, '%Y-%m') BETWEEN f.m AND t.m) AS customers
FROM months f JOIN months t ON f.m <= t.m"""
)

TIME_TO_NEXT_ORDER_SQL = (
    SILVER_CTES
    + """
, o AS (SELECT customer_id, order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY created_on, id) AS next
        FROM silver_orders WHERE customer_id IS NOT NULL),
w AS (SELECT next IS NOT NULL AS over,
             date_diff('day', order_date, coalesce(next, (SELECT max(order_date) FROM silver_orders))) AS days FROM o),
d AS (SELECT days, count(*) FILTER (over) AS returned, count(*) AS n FROM w GROUP BY 1),
s AS (SELECT days, returned, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS waiting FROM d)
SELECT CAST(days AS INTEGER) AS days, waiting, returned,
       product(1 - returned / waiting) OVER (ORDER BY days) AS share_waiting
FROM s WHERE returned > 0"""
)

UNUSUAL_REVENUE_DAYS_SQL = (
    SILVER_CTES
    + """
, r AS (SELECT order_date, sum(order_revenue) AS revenue FROM orders_rev GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
l AS (SELECT day, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
             ln(1 + CAST(greatest(coalesce(revenue, 0), 0) AS DOUBLE)) AS level FROM days LEFT JOIN r ON day = order_date),
e AS (SELECT a.day, any_value(a.revenue) AS revenue, any_value(a.level) AS level, median(b.level) AS expected
      FROM l a LEFT JOIN l b ON b.day BETWEEN a.day - 28 AND a.day + 28 AND b.day <> a.day GROUP BY 1),
s AS (SELECT a.day, median(abs(b.level - b.expected)) AS spread
      FROM e a LEFT JOIN e b ON b.day BETWEEN a.day - 28 AND a.day + 28 AND b.day <> a.day GROUP BY 1)
SELECT day AS order_date, revenue, exp(expected) - 1 AS expected_revenue,
       coalesce(spread > 0 AND abs(level - expected) > 6 * spread, false) AS unusual
FROM e JOIN s USING (day)"""
)

SALES_MART_BUILD_SQL = (
    SILVER_CTES
    + """
SELECT l.order_id, l.item_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month, o.customer_id, c.customer_type,
       o.order_type, a.city, a.state, a.postal_code, i.item_name, l.quantity, i.price AS unit_price,
       CAST(l.quantity * i.price AS DECIMAL(38,2)) AS line_revenue
FROM order_lines l JOIN silver_orders o ON o.id = l.order_id JOIN silver_items i ON i.id = l.item_id
LEFT JOIN silver_customers c ON c.id = o.customer_id LEFT JOIN silver_addresses a ON a.id = o.address_id"""
)

# Sets of exactly three items; larger ones are tested against plain counting.
FREQUENT_TRIPLES_SQL = (
    SILVER_CTES
    + """
, b AS (SELECT DISTINCT order_id, item_id FROM order_lines
        WHERE order_id IN (SELECT id FROM silver_orders) AND item_id IN (SELECT id FROM silver_items))
SELECT [x.item_id, y.item_id, z.item_id] AS items, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id
JOIN b z ON x.order_id = z.order_id AND y.item_id < z.item_id
GROUP BY ALL HAVING count(*) >= 5"""
)

DUPLICATE_ADDRESS_MERGE_SQL = (
    SILVER_CTES
    + """
, g AS (SELECT id, min(id) OVER w AS stays, count(*) OVER w AS n FROM silver_addresses
        WINDOW w AS (PARTITION BY house_number, street, city, state, postal_code)),
o AS (SELECT stays, count(*) AS n FROM silver_orders JOIN g ON address_id = g.id GROUP BY 1)
SELECT id AS address_id, g.n AS merged_addresses, coalesce(o.n, 0) AS orders FROM g LEFT JOIN o ON o.stays = id WHERE id = g.stays"""
)
