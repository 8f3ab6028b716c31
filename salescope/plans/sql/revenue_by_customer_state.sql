-- Completed revenue and orders per buyer home state and shipping state.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT c.state AS home_state, s.ship_state, CAST(round(sum(s.line_revenue), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT s.order_id) AS orders_count
FROM sales s JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = s.customer_id
GROUP BY c.state, s.ship_state
ORDER BY sum(s.line_revenue) DESC NULLS LAST, home_state NULLS FIRST, ship_state NULLS FIRST
