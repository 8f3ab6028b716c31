-- Each line with its product's list price and the discount.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT i.order_item_id, i.product_id, i.unit_price AS sale_price, p.unit_price AS list_price,
       CASE WHEN (p.unit_price) <> 0 THEN CAST(sign(p.unit_price - i.unit_price) * sign(p.unit_price) * ((2 * abs(CAST((p.unit_price - i.unit_price) * 100 AS HUGEINT)) * 10000 + abs(CAST((p.unit_price) * 100 AS HUGEINT))) // (2 * abs(CAST((p.unit_price) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS discount_pct
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
