WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM order_items i
    WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'Completed')
),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT p.product_a, p.product_b, p.n AS baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       (p.n * t.n)::DOUBLE / (a.n * b.n)::DOUBLE AS lift
FROM pairs p
JOIN sold a ON a.product_id = p.product_a
JOIN sold b ON b.product_id = p.product_b
CROSS JOIN total t
WHERE p.n >= 5 AND p.n * t.n > a.n * b.n
