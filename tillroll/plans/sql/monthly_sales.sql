-- Sales per month of the year, years pooled.
SELECT CAST(month(date) AS INTEGER) AS month, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
    CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM sales_lines
WHERE date IS NOT NULL
GROUP BY 1
