-- Gap-free numbering of distinct customer rows in signup order.
-- DuckDB dialect; tables are views named after the five shop tables.
SELECT CAST(row_number() OVER (ORDER BY signup_date ASC NULLS LAST, customer_id, customer_name NULLS FIRST, email NULLS FIRST,
       city NULLS FIRST, state NULLS FIRST, segment NULLS FIRST) AS BIGINT) AS customer_seq, customer_id, signup_date
FROM (SELECT DISTINCT * FROM customers) c
