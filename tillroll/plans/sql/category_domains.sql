-- Distinct values of each categorical column.
SELECT DISTINCT 'branch' AS column_name, branch AS value FROM sales_lines WHERE branch IS NOT NULL
UNION ALL
SELECT DISTINCT 'city' AS column_name, city AS value FROM sales_lines WHERE city IS NOT NULL
UNION ALL
SELECT DISTINCT 'customer_type' AS column_name, customer_type AS value FROM sales_lines WHERE customer_type IS NOT NULL
UNION ALL
SELECT DISTINCT 'gender' AS column_name, gender AS value FROM sales_lines WHERE gender IS NOT NULL
UNION ALL
SELECT DISTINCT 'product_line' AS column_name, product_line AS value FROM sales_lines WHERE product_line IS NOT NULL
UNION ALL
SELECT DISTINCT 'payment' AS column_name, payment AS value FROM sales_lines WHERE payment IS NOT NULL
