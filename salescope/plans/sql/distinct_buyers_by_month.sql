-- Distinct customers with a completed order per month.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS buyers
FROM shop_orders WHERE order_status = 'Completed' GROUP BY 1 ORDER BY 1
