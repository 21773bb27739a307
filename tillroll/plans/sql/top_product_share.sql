-- Each top-five line's percentage of the top five's combined sales.
WITH top AS (
    SELECT product_line, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales
    FROM sales_lines WHERE product_line IS NOT NULL GROUP BY product_line
    ORDER BY total_sales DESC, product_line
    LIMIT 5
)
SELECT product_line, total_sales,
    100.0 * total_sales / (SELECT CAST(sum(CAST(total_sales AS DECIMAL(38,4))) AS DOUBLE) FROM top) AS share_pct
FROM top
