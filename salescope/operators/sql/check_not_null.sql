-- Null counts of the required columns.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_count FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS null_count FROM categories
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_cost' AS column_name, count(*) FILTER (WHERE unit_cost IS NULL) AS null_count FROM products
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS null_count FROM customers
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_count FROM order_items
