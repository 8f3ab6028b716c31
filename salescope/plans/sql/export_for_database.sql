WITH spelt_customers AS (
    SELECT * REPLACE (coalesce(CASE trim(translate(segment, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
        WHEN 'consumer' THEN 'Consumer' WHEN 'corporate' THEN 'Corporate' WHEN 'small business' THEN 'Small Business' END, segment) AS segment)
    FROM customers
),
spelt_orders AS (
    SELECT * REPLACE (coalesce(CASE trim(translate(order_status, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
        WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END, order_status) AS order_status)
    FROM shop_orders
),
clean_categories AS (
    SELECT * FROM (SELECT DISTINCT * FROM categories)
    QUALIFY count(*) OVER (PARTITION BY category_id) = 1 AND category_id IS NOT NULL AND category_name IS NOT NULL
),
clean_products AS (
    SELECT * FROM (SELECT DISTINCT * FROM products)
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND product_id IS NOT NULL AND product_name IS NOT NULL
        AND category_id IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
),
clean_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM spelt_customers)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND customer_id IS NOT NULL AND customer_name IS NOT NULL
        AND signup_date IS NOT NULL AND coalesce(segment IN ('Consumer', 'Corporate', 'Small Business'), true)
),
clean_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM spelt_orders)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL
        AND order_date IS NOT NULL AND coalesce(order_status IN ('Completed', 'Cancelled', 'Returned'), true)
),
clean_items AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_items)
    QUALIFY count(*) OVER (PARTITION BY order_item_id) = 1 AND order_item_id IS NOT NULL AND order_id IS NOT NULL
        AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
),
kept_products AS (SELECT * FROM clean_products WHERE category_id IN (SELECT category_id FROM clean_categories)),
kept_orders AS (SELECT * FROM clean_orders WHERE customer_id IN (SELECT customer_id FROM clean_customers)),
kept_items AS (
    SELECT * FROM clean_items
    WHERE order_id IN (SELECT order_id FROM kept_orders) AND product_id IN (SELECT product_id FROM kept_products)
),
counts AS (
    SELECT 'categories' AS table_name, (SELECT count(*) FROM clean_categories) AS rows_in, (SELECT count(*) FROM clean_categories) AS rows_out
    UNION ALL SELECT 'products', (SELECT count(*) FROM clean_products), (SELECT count(*) FROM kept_products)
    UNION ALL SELECT 'customers', (SELECT count(*) FROM clean_customers), (SELECT count(*) FROM clean_customers)
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM clean_orders), (SELECT count(*) FROM kept_orders)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM clean_items), (SELECT count(*) FROM kept_items)
)
SELECT table_name, rows_in, rows_in - rows_out AS orphans, rows_out FROM counts
