-- Violation counts per table and check before a load.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT 'categories' AS table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT count(*) - count(DISTINCT category_id) AS primary_key, count(*) FILTER (WHERE category_name IS NULL) AS not_null, 0 AS allowed_values FROM categories
) UNPIVOT (violations FOR check_name IN (primary_key, not_null, allowed_values))
UNION ALL
SELECT 'products' AS table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT count(*) - count(DISTINCT product_id) AS primary_key, count(*) FILTER (WHERE product_name IS NULL OR category_id IS NULL OR unit_price IS NULL OR unit_cost IS NULL) AS not_null, 0 AS allowed_values FROM products
) UNPIVOT (violations FOR check_name IN (primary_key, not_null, allowed_values))
UNION ALL
SELECT 'customers' AS table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT count(*) - count(DISTINCT customer_id) AS primary_key, count(*) FILTER (WHERE customer_name IS NULL OR signup_date IS NULL) AS not_null, count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('Consumer', 'Corporate', 'Small Business')) AS allowed_values FROM customers
) UNPIVOT (violations FOR check_name IN (primary_key, not_null, allowed_values))
UNION ALL
SELECT 'shop_orders' AS table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT count(*) - count(DISTINCT order_id) AS primary_key, count(*) FILTER (WHERE customer_id IS NULL OR order_date IS NULL) AS not_null, count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('Completed', 'Cancelled', 'Returned')) AS allowed_values FROM shop_orders
) UNPIVOT (violations FOR check_name IN (primary_key, not_null, allowed_values))
UNION ALL
SELECT 'order_items' AS table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT count(*) - count(DISTINCT order_item_id) AS primary_key, count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL) AS not_null, 0 AS allowed_values FROM order_items
) UNPIVOT (violations FOR check_name IN (primary_key, not_null, allowed_values))
