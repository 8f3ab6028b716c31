-- Distinct customer rows per signup month.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS new_customers
FROM (SELECT DISTINCT * FROM customers) c GROUP BY 1 ORDER BY 1 NULLS FIRST
