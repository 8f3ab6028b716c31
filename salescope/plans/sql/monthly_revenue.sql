-- Revenue and distinct completed orders per month with sales lines.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders_count
FROM sales GROUP BY 1 ORDER BY 1
