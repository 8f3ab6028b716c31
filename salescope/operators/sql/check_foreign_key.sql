-- Child references with no parent row.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'products' AS child_table, 'category_id' AS child_column, category_id AS orphan_key, count(*) AS orphan_rows FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, customer_id AS orphan_key, count(*) AS orphan_rows FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, order_id AS orphan_key, count(*) AS orphan_rows FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, product_id AS orphan_key, count(*) AS orphan_rows FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
