-- Completed revenue, orders and average order value per segment.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (
    SELECT c.segment, sum(s.line_revenue) AS revenue, count(DISTINCT s.order_id) AS orders_count
    FROM sales s JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = s.customer_id GROUP BY c.segment
)
SELECT segment, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue, orders_count, CASE WHEN (orders_count) <> 0 THEN CAST(sign(revenue) * sign(orders_count) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((orders_count) * 100 AS HUGEINT))) // (2 * abs(CAST((orders_count) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_order_value
FROM g ORDER BY revenue DESC NULLS LAST, segment NULLS FIRST
