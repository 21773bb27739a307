-- Count, distinct values, most frequent value and its count per text column.
SELECT 'invoice_id' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT invoice_id AS v, count(*) AS n FROM sales_lines WHERE invoice_id IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'branch' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT branch AS v, count(*) AS n FROM sales_lines WHERE branch IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'city' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT city AS v, count(*) AS n FROM sales_lines WHERE city IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'customer_type' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT customer_type AS v, count(*) AS n FROM sales_lines WHERE customer_type IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'gender' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT gender AS v, count(*) AS n FROM sales_lines WHERE gender IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'product_line' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT product_line AS v, count(*) AS n FROM sales_lines WHERE product_line IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'date' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT strftime(date, '%Y-%m-%d') AS v, count(*) AS n FROM sales_lines WHERE date IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'time' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT time AS v, count(*) AS n FROM sales_lines WHERE time IS NOT NULL GROUP BY 1) t
UNION ALL
SELECT 'payment' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
    first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT payment AS v, count(*) AS n FROM sales_lines WHERE payment IS NOT NULL GROUP BY 1) t
