-- Monthly revenue from first completed orders and from later ones.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
first AS (
    SELECT customer_id, order_id, order_date, ship_state
    FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_status = 'Completed'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, ship_state NULLS FIRST) = 1
),
tagged AS (
    SELECT s.*, f.order_id IS NOT NULL AS is_first
    FROM sales s LEFT JOIN first f ON f.customer_id = s.customer_id AND f.order_id = s.order_id AND f.order_date = s.order_date
        AND f.ship_state IS NOT DISTINCT FROM s.ship_state
)
SELECT strftime(order_date, '%Y-%m') AS month,
       coalesce(CAST(round(sum(line_revenue) FILTER (WHERE is_first), 2) AS DECIMAL(38,2)), 0.00) AS new_revenue,
       coalesce(CAST(round(sum(line_revenue) FILTER (WHERE NOT is_first), 2) AS DECIMAL(38,2)), 0.00) AS repeat_revenue
FROM tagged GROUP BY 1 ORDER BY 1
