-- Margin per quarter and category at the cost in force on the order date, beside today's cost.
-- DuckDB dialect; tables are views named after the stored tables.
WITH lines AS (
    SELECT i.*, o.order_date, p.unit_cost, c.category_name,
           (SELECT max(k.unit_cost) FROM product_costs k WHERE k.product_id = i.product_id AND k.valid_from =
               (SELECT max(valid_from) FROM product_costs l WHERE l.product_id = i.product_id AND l.valid_from <= o.order_date)) AS cost
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)
    JOIN (SELECT DISTINCT * FROM products) p USING (product_id) JOIN (SELECT DISTINCT * FROM categories) c USING (category_id)
    WHERE order_status = 'Completed'
),
sums AS (
    SELECT year(order_date) || '-Q' || quarter(order_date) AS quarter, category_name,
           sum(quantity * unit_price) FILTER (WHERE cost IS NOT NULL) AS revenue, sum(quantity * cost) AS cost_at_sale,
           sum(quantity * unit_cost) FILTER (WHERE cost IS NOT NULL) AS cost_today, sum(quantity * (unit_price - cost)) AS gross_profit,
           count(*) FILTER (WHERE cost IS NULL) AS uncosted_lines
    FROM lines GROUP BY 1, 2
)
SELECT quarter, category_name, CAST(revenue AS DECIMAL(38,2)), CAST(cost_at_sale AS DECIMAL(38,2)), CAST(cost_today AS DECIMAL(38,2)),
       CAST(gross_profit AS DECIMAL(38,2)), CAST(round(CAST(100 * gross_profit AS DOUBLE) / nullif(revenue, 0), 2) AS DECIMAL(38,2)) AS margin_pct, uncosted_lines
FROM sums
