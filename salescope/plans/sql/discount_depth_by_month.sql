-- Lines below list price and the value-weighted discount per month of completed orders.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH l AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, i.quantity, i.unit_price, p.unit_price AS list_price
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
    WHERE o.order_status = 'Completed' AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL
),
g AS (
    SELECT month, count(*) AS lines, count(*) FILTER (WHERE unit_price < list_price) AS below_list,
           sum(quantity * list_price) AS list_value, sum(quantity * unit_price) AS sale_value
    FROM l GROUP BY month
)
SELECT month, lines, below_list AS lines_below_list, CASE WHEN (lines) <> 0 THEN CAST(sign(below_list) * sign(lines) * ((2 * abs(CAST((below_list) * 100 AS HUGEINT)) * 10000 + abs(CAST((lines) * 100 AS HUGEINT))) // (2 * abs(CAST((lines) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS below_list_pct,
       CASE WHEN (list_value) <> 0 THEN CAST(sign(list_value - sale_value) * sign(list_value) * ((2 * abs(CAST((list_value - sale_value) * 100 AS HUGEINT)) * 10000 + abs(CAST((list_value) * 100 AS HUGEINT))) // (2 * abs(CAST((list_value) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS discount_pct
FROM g ORDER BY month
