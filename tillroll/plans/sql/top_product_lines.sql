-- The five product lines with the most sales; ties to the smaller name.
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_line) AS INTEGER) AS rank, product_line, total_sales
FROM (
    SELECT product_line, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales
    FROM sales_lines WHERE product_line IS NOT NULL GROUP BY product_line
) p
ORDER BY total_sales DESC, product_line
LIMIT 5
