-- Latest completed order date per known customer.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH last AS (
    SELECT customer_id, max(order_date) AS last_order_date FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, l.last_order_date FROM last l JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = l.customer_id
