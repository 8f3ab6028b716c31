-- Completed revenue per signup-month cohort and months since signup.
-- DuckDB dialect; tables are views named after the five shop tables.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_state, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price AS line_revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
    WHERE o.order_status = 'Completed'
),
cohorts AS (
    SELECT DISTINCT customer_id, date_trunc('month', signup_date) AS cohort FROM customers WHERE signup_date IS NOT NULL
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
g AS (
    SELECT c.cohort,
           CAST((year(s.order_date) * 12 + month(s.order_date)) - (year(c.cohort) * 12 + month(c.cohort)) AS INTEGER) AS months_since_signup,
           sum(s.line_revenue) AS revenue
    FROM cohorts c JOIN sales s ON s.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.months_since_signup, z.cohort_size, CAST(round(g.revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN (z.cohort_size) <> 0 THEN CAST(sign(g.revenue) * sign(z.cohort_size) * ((2 * abs(CAST((g.revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((z.cohort_size) * 100 AS HUGEINT))) // (2 * abs(CAST((z.cohort_size) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS revenue_per_customer
FROM g JOIN sizes z ON z.cohort = g.cohort ORDER BY g.cohort, g.months_since_signup
