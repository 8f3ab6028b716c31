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
judged AS (
    SELECT 'categories' AS table_name, category_id IS NULL OR category_name IS NULL OR count(*) OVER (PARTITION BY category_id) > 1 AS faulty
    FROM (SELECT DISTINCT * FROM categories)
    UNION ALL
    SELECT 'products', product_id IS NULL OR product_name IS NULL OR category_id IS NULL OR unit_price IS NULL OR unit_cost IS NULL
        OR count(*) OVER (PARTITION BY product_id) > 1
    FROM (SELECT DISTINCT * FROM products)
    UNION ALL
    SELECT 'customers', customer_id IS NULL OR customer_name IS NULL OR signup_date IS NULL
        OR coalesce(segment NOT IN ('Consumer', 'Corporate', 'Small Business'), false) OR count(*) OVER (PARTITION BY customer_id) > 1
    FROM (SELECT DISTINCT * FROM spelt_customers)
    UNION ALL
    SELECT 'shop_orders', order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
        OR coalesce(order_status NOT IN ('Completed', 'Cancelled', 'Returned'), false) OR count(*) OVER (PARTITION BY order_id) > 1
    FROM (SELECT DISTINCT * FROM spelt_orders)
    UNION ALL
    SELECT 'order_items', order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
        OR count(*) OVER (PARTITION BY order_item_id) > 1
    FROM (SELECT DISTINCT * FROM order_items)
),
given AS (
    SELECT 'categories' AS table_name, count(*) AS n FROM categories
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
)
SELECT g.table_name, g.n AS rows_in, g.n - count(j.faulty) AS repeats,
       count(*) FILTER (WHERE j.faulty) AS faulty, count(*) FILTER (WHERE NOT j.faulty) AS rows_out
FROM given g LEFT JOIN judged j ON j.table_name = g.table_name
GROUP BY g.table_name, g.n
