-- Distinct orders per customer id.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT customer_id, count(*) AS orders_count FROM (SELECT DISTINCT * FROM shop_orders) o GROUP BY customer_id ORDER BY orders_count DESC, customer_id
