-- Key values held by more than one row.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'categories' AS table_name, category_id AS key_value, count(*) AS occurrences FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, count(*) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, order_id AS key_value, count(*) AS occurrences FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS key_value, count(*) AS occurrences FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
