-- Branch performance per (branch, city) seen together, rounded half-even on x * 100.
SELECT branch, city, round_even(total_sales * 100, 0) / 100 AS total_sales, round_even(avg_transaction * 100, 0) / 100 AS avg_transaction,
    transactions, round_even(avg_rating * 100, 0) / 100 AS avg_rating
FROM (
    SELECT branch, city, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales, CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) / count(total) AS avg_transaction,
        CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
    FROM sales_lines
    WHERE branch IS NOT NULL AND city IS NOT NULL
    GROUP BY branch, city
) f
