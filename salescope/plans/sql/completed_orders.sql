-- Distinct order rows with status exactly Completed.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT * FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed'
