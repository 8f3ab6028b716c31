-- Mean and median days between consecutive completed order days per buyer.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE order_status = 'Completed'
),
gaps AS (
    SELECT customer_id, order_date,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
    FROM days
),
g AS (
    SELECT customer_id, count(*) AS order_days, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           median(gap) AS median_gap
    FROM gaps GROUP BY customer_id HAVING count(*) >= 2
)
SELECT customer_id, order_days, first_order_date, last_order_date,
       CASE WHEN (order_days - 1) <> 0 THEN CAST(sign(date_diff('day', first_order_date, last_order_date)) * sign(order_days - 1) * ((2 * abs(CAST((date_diff('day', first_order_date, last_order_date)) * 100 AS HUGEINT)) * 100 + abs(CAST((order_days - 1) * 100 AS HUGEINT))) // (2 * abs(CAST((order_days - 1) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS mean_gap_days,
       CAST(median_gap AS DECIMAL(38,1)) AS median_gap_days
FROM g
