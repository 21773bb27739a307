-- One row per customer segment with its keys.
SELECT CAST(('0x' || substr(md5(customer_type || gender), 1, 15))::UBIGINT AS BIGINT) AS customer_id, CAST(('0x' || substr(md5(customer_type), 1, 15))::UBIGINT AS BIGINT) AS customer_type_id, CAST(('0x' || substr(md5(gender), 1, 15))::UBIGINT AS BIGINT) AS gender_id
FROM (SELECT DISTINCT customer_type, gender FROM sales_lines WHERE customer_type IS NOT NULL AND gender IS NOT NULL) s
