-- Customer segment dimension.
SELECT md5(customer_type || gender) AS customer_id, customer_type, gender, CAST(1 AS BIGINT) AS _version
FROM (SELECT DISTINCT customer_type, gender FROM sales_lines WHERE customer_type IS NOT NULL AND gender IS NOT NULL) s
