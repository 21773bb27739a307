-- Type and non-null count of every column of the loadable lines.
SELECT 'batch_id' AS column_name, 'string' AS data_type, CAST(count(batch_id) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'line_no' AS column_name, 'int' AS data_type, CAST(count(line_no) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'invoice_id' AS column_name, 'string' AS data_type, CAST(count(invoice_id) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'branch' AS column_name, 'string' AS data_type, CAST(count(branch) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'city' AS column_name, 'string' AS data_type, CAST(count(city) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'customer_type' AS column_name, 'string' AS data_type, CAST(count(customer_type) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, CAST(count(gender) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'product_line' AS column_name, 'string' AS data_type, CAST(count(product_line) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'unit_price' AS column_name, 'double' AS data_type, CAST(count(unit_price) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'quantity' AS column_name, 'int' AS data_type, CAST(count(quantity) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'tax_5percent' AS column_name, 'double' AS data_type, CAST(count(tax_5percent) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'total' AS column_name, 'double' AS data_type, CAST(count(total) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'date' AS column_name, 'date' AS data_type, CAST(count(date) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'time' AS column_name, 'string' AS data_type, CAST(count(time) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'payment' AS column_name, 'string' AS data_type, CAST(count(payment) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'cogs' AS column_name, 'double' AS data_type, CAST(count(cogs) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'gross_margin_percent' AS column_name, 'double' AS data_type, CAST(count(gross_margin_percent) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'gross_income' AS column_name, 'double' AS data_type, CAST(count(gross_income) AS BIGINT) AS non_null FROM sales_lines
UNION ALL
SELECT 'rating' AS column_name, 'double' AS data_type, CAST(count(rating) AS BIGINT) AS non_null FROM sales_lines
