-- Rows per stored table after a reload equal the input rows.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_items
