-- Completed orders per buyer and a repeat flag.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT customer_id, count(*) AS completed_orders, CAST(CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat
FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed' GROUP BY customer_id
