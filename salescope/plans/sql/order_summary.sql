-- One-row overview of the order data.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH o AS (SELECT DISTINCT * FROM shop_orders), sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
SELECT (SELECT count(*) FROM o) AS total_orders,
       (SELECT min(order_date) FROM o) AS first_order_date,
       (SELECT max(order_date) FROM o) AS last_order_date,
       (SELECT count(*) FROM o WHERE order_status = 'Completed') AS completed_orders,
       (SELECT CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) FROM sales) AS completed_revenue,
       (SELECT count(DISTINCT order_id) FROM o WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)) AS orders_without_lines
