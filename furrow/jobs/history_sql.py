"""DuckDB statements with the same results as the jobs over the order exports."""

ORDER_STATUS_HISTORY_SQL = """
WITH s AS (
    SELECT * FROM order_exports QUALIFY row_number() OVER (PARTITION BY id, exportedOn ORDER BY exportRow DESC) = 1),
c AS (
    SELECT *, row(customerId, addressId, createdOn, deliveryDate, deliveredOn)::VARCHAR AS state FROM s),
v AS (
    SELECT * FROM c QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY exportedOn))
SELECT id, customerId, addressId, createdOn, deliveryDate, deliveredOn, exportedOn AS valid_from,
       lead(exportedOn) OVER (PARTITION BY id ORDER BY exportedOn) AS valid_to
FROM v"""

ORDER_BACKLOG_BY_NIGHT_SQL = """
WITH nights AS (SELECT DISTINCT exportedOn AS exported_on FROM order_exports),
known AS (
    SELECT exported_on, deliveryDate, deliveredOn FROM nights JOIN order_exports ON exportedOn <= exported_on
    QUALIFY row_number() OVER (PARTITION BY exported_on, id ORDER BY exportedOn DESC, exportRow DESC) = 1)
SELECT exported_on, count(*) FILTER (deliveryDate IS NULL) AS awaiting_dispatch,
       count(*) FILTER (deliveryDate IS NOT NULL AND deliveredOn IS NULL) AS in_transit,
       count(*) FILTER (deliveryDate IS NOT NULL AND deliveredOn IS NOT NULL) AS delivered
FROM known GROUP BY 1"""

ORDERS_AS_KNOWN_AT_DISPATCH_SQL = f"""
WITH h AS ({ORDER_STATUS_HISTORY_SQL})
SELECT n.id, n.deliveryDate AS dispatched_on, t.valid_from AS known_since, t.addressId AS address_then,
       n.addressId AS address_now, t.id IS NOT NULL AND t.addressId IS DISTINCT FROM n.addressId AS corrected_late
FROM h n LEFT JOIN h t ON t.id = n.id AND t.valid_from <= n.deliveryDate AND (t.valid_to IS NULL OR t.valid_to > n.deliveryDate)
WHERE n.valid_to IS NULL AND n.deliveryDate IS NOT NULL"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH h AS ({ORDER_STATUS_HISTORY_SQL}),
span AS (SELECT min(exportedOn) AS a, max(exportedOn) AS z FROM order_exports),
m AS (SELECT unnest(generate_series(date_trunc('month', a)::TIMESTAMP, date_trunc('month', z)::TIMESTAMP - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month, z FROM span),
c AS (SELECT month, z, (SELECT min(exportedOn) FROM order_exports WHERE exportedOn >= month + INTERVAL 1 MONTH) AS closed_on FROM m),
r AS (SELECT OrderId, CAST(sum(Quantity * CAST(price AS DECIMAL(10,2))) AS DECIMAL(38,2)) AS revenue
      FROM order_details JOIN products ON ItemId = id GROUP BY 1),
o AS (SELECT h.*, revenue, date_trunc('month', createdOn)::TIMESTAMP AS month FROM h LEFT JOIN r ON h.id = OrderId
      WHERE createdOn <= deliveryDate AND deliveryDate <= deliveredOn)
SELECT strftime(c.month, '%Y-%m') AS order_month, closed_on,
       count(*) FILTER (valid_from <= closed_on AND (valid_to IS NULL OR valid_to > closed_on)) AS orders_at_close,
       CAST(sum(revenue) FILTER (valid_from <= closed_on AND (valid_to IS NULL OR valid_to > closed_on)) AS DECIMAL(38,2)) AS revenue_at_close,
       count(*) FILTER (valid_from <= z AND valid_to IS NULL) AS orders_now,
       CAST(sum(revenue) FILTER (valid_from <= z AND valid_to IS NULL) AS DECIMAL(38,2)) AS revenue_now
FROM c LEFT JOIN o ON o.month = c.month GROUP BY c.month, closed_on"""
