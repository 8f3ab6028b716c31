-- Ten known customers with the highest completed revenue.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT c.customer_id, c.customer_name, c.segment, CAST(round(sum(s.line_revenue), 2) AS DECIMAL(38,2)) AS lifetime_revenue, count(DISTINCT s.order_id) AS total_orders
FROM sales s JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.customer_name, c.segment
ORDER BY sum(s.line_revenue) DESC NULLS LAST, c.customer_id LIMIT 10
