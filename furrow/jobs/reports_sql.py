"""The business reports restated in DuckDB SQL, over the raw exports
registered as views under their table names. The tests compare each report in
:mod:`furrow.jobs.reports` with its statement."""

from __future__ import annotations

from furrow.jobs.layers_sql import SILVER_CTES


def _month_index(col: str) -> str:
    return f"(CAST(substr({col}, 1, 4) AS INTEGER) * 12 + CAST(substr({col}, 6, 2) AS INTEGER))"


MONTHLY_REVENUE_GROWTH_SQL = SILVER_CTES + """
SELECT m.order_month, m.total_monthly_revenue AS revenue, p.total_monthly_revenue AS prev_revenue,
       CASE WHEN p.total_monthly_revenue IS NULL OR p.total_monthly_revenue = 0 OR m.total_monthly_revenue IS NULL
            THEN NULL
            ELSE CAST(m.total_monthly_revenue - p.total_monthly_revenue AS DOUBLE)
                 / CAST(p.total_monthly_revenue AS DOUBLE) * 100 END AS mom_growth_pct
FROM monthly_kpis m
LEFT JOIN monthly_kpis p ON """ + _month_index("m.order_month") + " = " + _month_index("p.order_month") + " + 1"

TOP_PRODUCTS_BY_REVENUE_SQL = SILVER_CTES + """
SELECT * FROM (
    SELECT CAST(rank() OVER (ORDER BY total_item_revenue DESC) AS INTEGER) AS rank,
           id, item_name, total_item_revenue, total_units_sold
    FROM product_kpis WHERE total_item_revenue IS NOT NULL)
WHERE rank <= 10"""

TOP_PRODUCTS_PER_MONTH_SQL = SILVER_CTES + """
, units AS (
    SELECT strftime(o.order_date, '%Y-%m') AS order_month, l.item_id, CAST(sum(l.quantity) AS BIGINT) AS units
    FROM order_lines l JOIN silver_orders o ON l.order_id = o.id
    WHERE l.item_id IN (SELECT id FROM silver_items)
    GROUP BY 1, 2)
SELECT order_month, item_id, units, rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY order_month ORDER BY units DESC) AS INTEGER) AS rank
    FROM units WHERE units IS NOT NULL)
WHERE rank <= 5"""

STATE_MARKET_PENETRATION_SQL = SILVER_CTES + """
, ac AS (SELECT state, count(*) AS address_count FROM silver_addresses GROUP BY 1),
oc AS (SELECT state, count(DISTINCT customer_id) AS customer_count, count(*) AS order_count FROM delivery GROUP BY 1)
SELECT ac.state, ac.address_count, coalesce(oc.customer_count, 0) AS customer_count,
       coalesce(oc.order_count, 0) AS order_count
FROM ac LEFT JOIN oc ON ac.state IS NOT DISTINCT FROM oc.state"""

LATE_DELIVERY_RATE_BY_STATE_SQL = SILVER_CTES + """
SELECT state, count(*) AS orders, count(*) FILTER (WHERE delivery_days > 7) AS late_orders,
       CAST(count(*) FILTER (WHERE delivery_days > 7) AS DOUBLE) / count(*) AS late_share
FROM delivery GROUP BY 1"""

CUSTOMER_VALUE_TIER_DISTRIBUTION_SQL = SILVER_CTES + """
SELECT value_tier, count(*) AS customers, CAST(sum(total_lifetime_value) AS DECIMAL(38,2)) AS total_value
FROM customer_kpis_tiered GROUP BY 1"""

TOP_VIP_CUSTOMERS_SQL = SILVER_CTES + """
SELECT * FROM (
    SELECT CAST(rank() OVER (ORDER BY total_lifetime_value DESC) AS INTEGER) AS rank,
           customer_id, total_lifetime_value, total_lifetime_orders, total_coupons_received
    FROM customer_kpis
    WHERE total_lifetime_value IS NOT NULL
      AND customer_id IN (SELECT id FROM silver_customers WHERE lower(customer_type) = 'vip'))
WHERE rank <= 20"""

STATE_REVENUE_SQL = SILVER_CTES + """
SELECT a.state, count(*) AS orders, CAST(round(sum(o.order_revenue), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(o.coupon_amount) AS BIGINT) AS coupons
FROM orders_rev o JOIN silver_addresses a ON o.address_id = a.id GROUP BY 1"""

MONTHLY_REVENUE_BY_ORDER_TYPE_ROLLUP_SQL = SILVER_CTES + """
, r AS (SELECT strftime(order_date, '%Y-%m') AS order_month, order_type, order_revenue FROM orders_rev)
SELECT order_month, order_type, count(*) AS orders, CAST(round(sum(order_revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM r GROUP BY ROLLUP (order_month, order_type)"""

DAILY_ORDER_VOLUME_SQL = SILVER_CTES + """
SELECT order_date, count(*) AS orders, CAST(sum(coupon_amount) AS BIGINT) AS coupons,
       CAST(round(sum(order_revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM orders_rev GROUP BY 1"""

CUSTOMER_CHURN_FLAGS_SQL = SILVER_CTES + """
, per AS (SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date
          FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, orders, last_order_date,
       CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM silver_orders)) AS INTEGER) AS days_since_last,
       date_diff('day', last_order_date, (SELECT max(order_date) FROM silver_orders)) > 180 AS churned
FROM per"""

MONTHLY_COHORT_RETENTION_SQL = SILVER_CTES + """
, act AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month FROM silver_orders WHERE customer_id IS NOT NULL),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_month, CAST(""" + _month_index("a.month") + " - " + _month_index("c.cohort_month") + """ AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers
FROM act a JOIN coh c USING (customer_id) JOIN sz s USING (cohort_month) GROUP BY 1, 2, 3"""

REPEAT_PURCHASE_INTERVAL_SQL = SILVER_CTES + """
, seq AS (SELECT customer_id, order_date,
                 lag(order_date) OVER (PARTITION BY customer_id ORDER BY created_on, id) AS prev
          FROM silver_orders WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS orders, CAST(median(date_diff('day', prev, order_date)) AS DOUBLE) AS median_gap_days
FROM seq GROUP BY 1 HAVING count(*) >= 2"""

CUSTOMER_RUNNING_VALUE_SQL = SILVER_CTES + """
SELECT id, customer_id, created_on,
       row_number() OVER (PARTITION BY customer_id ORDER BY created_on, id) AS order_seq,
       CAST(sum(coalesce(order_revenue, 0)) OVER (PARTITION BY customer_id ORDER BY created_on, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_value
FROM orders_rev"""

ROLLING_28_DAY_REVENUE_SQL = SILVER_CTES + """
, daily AS (SELECT order_date, count(*) AS n, sum(order_revenue) AS rev FROM orders_rev GROUP BY 1)
SELECT d.order_date, CAST(sum(x.n) AS BIGINT) AS orders_28d, CAST(round(sum(x.rev), 2) AS DECIMAL(38,2)) AS revenue_28d
FROM daily d JOIN daily x ON x.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY 1"""

ITEM_CO_PURCHASE_PAIRS_SQL = SILVER_CTES + """
, basket AS (SELECT DISTINCT order_id, item_id FROM order_lines
             WHERE item_id IN (SELECT id FROM silver_items) AND order_id IN (SELECT id FROM silver_orders))
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

ORDER_VALUE_HISTOGRAM_SQL = SILVER_CTES + """
SELECT CASE WHEN order_revenue IS NULL THEN 'none' WHEN order_revenue < 0 THEN 'negative'
            WHEN order_revenue >= 10000 THEN '10000' WHEN order_revenue >= 5000 THEN '5000'
            WHEN order_revenue >= 2500 THEN '2500' WHEN order_revenue >= 1000 THEN '1000'
            WHEN order_revenue >= 500 THEN '500' WHEN order_revenue >= 250 THEN '250'
            WHEN order_revenue >= 100 THEN '100' WHEN order_revenue >= 50 THEN '50'
            WHEN order_revenue >= 25 THEN '25' WHEN order_revenue >= 10 THEN '10' ELSE '0' END AS band,
       count(*) AS orders, CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue
FROM orders_rev GROUP BY 1"""

CUSTOMER_ORDER_HISTORY_SQL = SILVER_CTES + """
SELECT id, order_date, order_type, coupon_amount, order_revenue AS revenue FROM orders_rev WHERE customer_id = 42"""

DELIVERY_DAYS_PER_ORDER_SQL = SILVER_CTES + """
SELECT o.id, a.state,
       CAST(date_diff('day', CAST(o.dispatch_time AS DATE), CAST(o.delivery_time AS DATE)) AS INTEGER) AS delivery_days
FROM silver_orders o LEFT JOIN silver_addresses a ON o.address_id = a.id"""

POSTAL_CODE_COVERAGE_BY_STATE_SQL = SILVER_CTES + """
SELECT state, count(*) AS addresses, count(postal_code) AS with_postal_code,
       CAST(count(postal_code) AS DOUBLE) / count(*) AS coverage
FROM silver_addresses GROUP BY 1"""

REVENUE_RECONCILIATION_GAP_SQL = SILVER_CTES + """
, t AS (SELECT
    (SELECT CAST(sum(total_item_revenue) AS DECIMAL(38,2)) FROM product_kpis) AS product_revenue,
    (SELECT CAST(sum(total_monthly_revenue) AS DECIMAL(38,2)) FROM monthly_kpis) AS monthly_revenue,
    (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM priced_lines
     WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM silver_orders)) AS outside_revenue)
SELECT product_revenue, monthly_revenue, outside_revenue,
       CAST(coalesce(product_revenue, 0) - coalesce(monthly_revenue, 0) AS DECIMAL(38,2)) AS gap
FROM t"""

ADDRESS_DUPLICATE_GROUPS_SQL = SILVER_CTES + """
, g AS (SELECT house_number, street, city, state, postal_code, min(id) AS group_id, count(*) AS group_size
        FROM silver_addresses GROUP BY ALL HAVING count(*) >= 2)
SELECT a.id, g.group_id, g.group_size
FROM silver_addresses a JOIN g
  ON a.house_number IS NOT DISTINCT FROM g.house_number AND a.street IS NOT DISTINCT FROM g.street
 AND a.city IS NOT DISTINCT FROM g.city AND a.state IS NOT DISTINCT FROM g.state
 AND a.postal_code IS NOT DISTINCT FROM g.postal_code"""

CUSTOMER_HOUSEHOLD_LINKS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT customerId AS c, addressId AS a FROM order_headers
    WHERE customerId IN (SELECT id FROM customers) AND addressId IN (SELECT id FROM addresses)),
reach(c1, c2) AS (
    SELECT c, c FROM edges
    UNION
    SELECT r.c1, e2.c FROM reach r JOIN edges e1 ON e1.c = r.c2 JOIN edges e2 ON e2.a = e1.a),
comp AS (SELECT c1 AS customer_id, min(c2) AS household_id FROM reach GROUP BY 1)
SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size FROM comp"""

DELIVERY_TIME_TREND_BY_STATE_SQL = SILVER_CTES + """
SELECT state, strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
       CAST(sign(sum(delivery_days)) * ((abs(sum(delivery_days)) * 20 + count(*)) // (2 * count(*))) AS DOUBLE) / 10
           AS avg_delivery_days
FROM delivery GROUP BY 1, 2"""

COUPON_COST_BY_MONTH_SQL = SILVER_CTES + """
, m AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
               count(*) FILTER (WHERE coupon_amount > 0) AS coupon_orders,
               CAST(sum(coupon_amount) AS BIGINT) AS coupons,
               CAST(round(sum(order_revenue), 2) AS DECIMAL(38,2)) AS revenue
        FROM orders_rev GROUP BY 1)
SELECT *, CASE WHEN revenue IS NOT NULL AND revenue <> 0
               THEN CAST(coupons AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS coupon_share_pct
FROM m"""

CUSTOMER_ADDRESS_CHANGES_SQL = """
SELECT customerId AS customer_id, count(*) AS orders, count(DISTINCT addressId) AS distinct_addresses
FROM order_headers
WHERE customerId IN (SELECT id FROM customers) AND addressId IN (SELECT id FROM addresses)
GROUP BY 1 HAVING count(DISTINCT addressId) > 1"""

CROP_SEASONALITY_SQL = SILVER_CTES + """
, items AS (SELECT id, nullif(lower(regexp_extract(item_name, '(?i)([a-z]+) seeds', 1)), '') AS crop FROM silver_items),
u AS (SELECT i.crop, CAST(month(o.order_date) AS INTEGER) AS month, CAST(sum(l.quantity) AS BIGINT) AS units
      FROM order_lines l JOIN items i ON l.item_id = i.id JOIN silver_orders o ON l.order_id = o.id
      GROUP BY 1, 2)
SELECT crop, month, units,
       CASE WHEN sum(units) OVER (PARTITION BY crop) <> 0
            THEN CAST(units AS DOUBLE) / CAST(sum(units) OVER (PARTITION BY crop) AS DOUBLE) END AS share
FROM u WHERE units IS NOT NULL"""

ORDER_FULFILMENT_FUNNEL_SQL = """
SELECT strftime(createdOn, '%Y-%m') AS order_month, count(*) AS orders, count(deliveryDate) AS dispatched,
       count(deliveredOn) AS delivered,
       count(*) FILTER (WHERE coalesce(createdOn <= deliveryDate AND deliveryDate <= deliveredOn, false)) AS valid_orders,
       CAST(count(deliveredOn) AS DOUBLE) / count(*) AS delivered_share
FROM order_headers GROUP BY 1"""
