-- Per customer type and gender that occur.
SELECT customer_type, gender, CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
        coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
    FROM sales_lines
    WHERE customer_type IS NOT NULL AND gender IS NOT NULL
    GROUP BY customer_type, gender
