-- Daily sales per branch over the loadable lines.
SELECT date, branch, CAST(coalesce(sum(CAST(total AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_sales,
    CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions, CAST(count(*) AS BIGINT) AS lines,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM sales_lines
WHERE date IS NOT NULL AND branch IS NOT NULL
GROUP BY date, branch
