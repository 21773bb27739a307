-- Gross income as a percentage of sales per product line.
SELECT product_line, total_sales, gross_income,
    CASE WHEN total_sales <> 0 THEN 100.0 * gross_income / total_sales END AS margin_pct
FROM (
    SELECT product_line, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
        coalesce(CAST(sum(CAST(gross_income AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS gross_income
    FROM sales_lines WHERE product_line IS NOT NULL GROUP BY product_line
) p
ORDER BY margin_pct DESC NULLS LAST, product_line
