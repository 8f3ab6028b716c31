-- Revenue, cost and profit per line of a known product.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT i.order_item_id, i.product_id, CAST(i.quantity * i.unit_price AS DECIMAL(38,2)) AS line_revenue,
       CAST(i.quantity * p.unit_cost AS DECIMAL(38,2)) AS line_cost, CAST(i.quantity * (i.unit_price - p.unit_cost) AS DECIMAL(38,2)) AS line_profit
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
