-- One row per distinct customer_type with its integer hash key.
SELECT CAST(('0x' || substr(md5(customer_type), 1, 15))::UBIGINT AS BIGINT) AS customer_type_id, customer_type AS type_name
FROM (SELECT DISTINCT customer_type FROM sales_lines WHERE customer_type IS NOT NULL) v
