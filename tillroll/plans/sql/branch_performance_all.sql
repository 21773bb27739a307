-- Branch performance over every pair of a known branch and a known city.
SELECT b.branch, c.city, round_even(coalesce(f.total_sales, 0.0) * 100, 0) / 100 AS total_sales,
    round_even(f.avg_transaction * 100, 0) / 100 AS avg_transaction, coalesce(f.transactions, 0) AS transactions,
    round_even(f.avg_rating * 100, 0) / 100 AS avg_rating
FROM (SELECT DISTINCT branch FROM sales_lines WHERE branch IS NOT NULL) b
CROSS JOIN (SELECT DISTINCT city FROM sales_lines WHERE city IS NOT NULL) c
LEFT JOIN (
    SELECT branch, city, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales, CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) / count(total) AS avg_transaction,
        CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
    FROM sales_lines
    WHERE branch IS NOT NULL AND city IS NOT NULL
    GROUP BY branch, city
) f ON f.branch = b.branch AND f.city = c.city
