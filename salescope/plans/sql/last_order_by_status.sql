-- Latest order date per customer and status.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT customer_id, order_status, max(order_date) AS last_order_date FROM shop_orders GROUP BY customer_id, order_status
