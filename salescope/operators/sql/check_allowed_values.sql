-- Segment and status values outside their lists.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'customers' AS table_name, 'segment' AS column_name, segment AS value, count(*) AS occurrences
FROM customers WHERE segment IS NOT NULL AND segment NOT IN ('Consumer', 'Corporate', 'Small Business') GROUP BY segment
UNION ALL
SELECT 'shop_orders', 'order_status', order_status, count(*)
FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('Completed', 'Cancelled', 'Returned') GROUP BY order_status
