-- Per customer type and gender, every combination of known values.
SELECT t.customer_type, g.gender, coalesce(s.transactions, 0) AS transactions,
    coalesce(s.total_sales, 0.0) AS total_sales, s.avg_rating
FROM (SELECT DISTINCT customer_type FROM sales_lines WHERE customer_type IS NOT NULL) t
CROSS JOIN (SELECT DISTINCT gender FROM sales_lines WHERE gender IS NOT NULL) g
LEFT JOIN (
    SELECT customer_type, gender, CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
        coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
    FROM sales_lines
    WHERE customer_type IS NOT NULL AND gender IS NOT NULL
    GROUP BY customer_type, gender
) s ON s.customer_type = t.customer_type AND s.gender = g.gender
