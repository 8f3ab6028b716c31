-- Known customers idle more than 90 days before the as-of date.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH last AS (
    SELECT customer_id, max(order_date) AS last_order_date FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, l.last_order_date,
       CAST(date_diff('day', l.last_order_date, (SELECT max(order_date) FROM shop_orders)) AS BIGINT) AS days_since_last_order
FROM last l JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = l.customer_id
WHERE date_diff('day', l.last_order_date, (SELECT max(order_date) FROM shop_orders)) > 90
ORDER BY days_since_last_order DESC, c.customer_id
