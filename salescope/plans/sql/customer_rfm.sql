-- Recency, frequency and monetary value per buying known customer.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
g AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency, sum(line_revenue) AS monetary
    FROM sales GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, CAST(date_diff('day', g.last_order_date, (SELECT max(order_date) FROM shop_orders)) AS BIGINT) AS recency_days,
       g.frequency, CAST(round(g.monetary, 2) AS DECIMAL(38,2)) AS monetary
FROM g JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = g.customer_id
ORDER BY g.monetary DESC NULLS LAST, c.customer_id
