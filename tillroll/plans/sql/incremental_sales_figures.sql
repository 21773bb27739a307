-- Sales figures overall, by month, branch, product line and customer segment, in one table.
SELECT CASE WHEN grouping(year) = 0 THEN 'month' WHEN grouping(branch) = 0 THEN 'branch'
        WHEN grouping(product_line) = 0 THEN 'product_line' WHEN grouping(gender) = 0 THEN 'customer_segment'
        ELSE 'all' END AS report,
    year, month, branch, city, product_line, customer_type, gender,
    CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
    CAST(sum(CAST(gross_income AS DECIMAL(18,4))) AS DOUBLE) AS gross_income,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines, count(DISTINCT invoice_id) AS transactions,
    CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_transaction,
    CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating
FROM (SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM sales_lines) l
GROUP BY GROUPING SETS ((), (year, month), (branch, city), (product_line), (customer_type, gender))
HAVING (grouping(branch) = 1 OR (branch IS NOT NULL AND city IS NOT NULL))
    AND (grouping(product_line) = 1 OR product_line IS NOT NULL)
    AND (grouping(gender) = 1 OR (gender IS NOT NULL AND customer_type IS NOT NULL))
