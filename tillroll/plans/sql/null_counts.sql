-- Missing values in every column of the loadable lines.
SELECT 'batch_id' AS column_name, CAST(count(*) FILTER (WHERE batch_id IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'invoice_id' AS column_name, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'branch' AS column_name, CAST(count(*) FILTER (WHERE branch IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'customer_type' AS column_name, CAST(count(*) FILTER (WHERE customer_type IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'product_line' AS column_name, CAST(count(*) FILTER (WHERE product_line IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'tax_5percent' AS column_name, CAST(count(*) FILTER (WHERE tax_5percent IS NULL OR isnan(tax_5percent)) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'total' AS column_name, CAST(count(*) FILTER (WHERE total IS NULL OR isnan(total)) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'time' AS column_name, CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'payment' AS column_name, CAST(count(*) FILTER (WHERE payment IS NULL) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'cogs' AS column_name, CAST(count(*) FILTER (WHERE cogs IS NULL OR isnan(cogs)) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'gross_margin_percent' AS column_name, CAST(count(*) FILTER (WHERE gross_margin_percent IS NULL OR isnan(gross_margin_percent)) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'gross_income' AS column_name, CAST(count(*) FILTER (WHERE gross_income IS NULL OR isnan(gross_income)) AS BIGINT) AS nulls FROM sales_lines
UNION ALL
SELECT 'rating' AS column_name, CAST(count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS BIGINT) AS nulls FROM sales_lines
