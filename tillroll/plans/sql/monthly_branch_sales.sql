-- Sales per branch and calendar month, years kept apart.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, branch,
    coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
    CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM sales_lines
WHERE date IS NOT NULL AND branch IS NOT NULL
GROUP BY 1, 2, 3
