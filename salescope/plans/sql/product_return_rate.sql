-- Cancellation and return rates per product with at least 20 orders.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH lines AS (
    SELECT DISTINCT i.product_id, o.order_id, o.order_status
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
),
g AS (
    SELECT product_id, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
           count(DISTINCT order_id) FILTER (WHERE order_status = 'Returned') AS returned_orders
    FROM lines GROUP BY product_id HAVING count(DISTINCT order_id) >= 20
)
SELECT g.product_id, p.product_name, orders, cancelled_orders, returned_orders, CASE WHEN (orders) <> 0 THEN CAST(sign(cancelled_orders) * sign(orders) * ((2 * abs(CAST((cancelled_orders) * 100 AS HUGEINT)) * 10000 + abs(CAST((orders) * 100 AS HUGEINT))) // (2 * abs(CAST((orders) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS cancel_rate_pct,
       CASE WHEN (orders) <> 0 THEN CAST(sign(returned_orders) * sign(orders) * ((2 * abs(CAST((returned_orders) * 100 AS HUGEINT)) * 10000 + abs(CAST((orders) * 100 AS HUGEINT))) // (2 * abs(CAST((orders) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS return_rate_pct
FROM g JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = g.product_id ORDER BY return_rate_pct DESC, g.product_id
