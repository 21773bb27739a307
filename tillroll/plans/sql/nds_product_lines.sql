-- One row per distinct product_line with its integer hash key.
SELECT CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_line_id, product_line AS line_name
FROM (SELECT DISTINCT product_line FROM sales_lines WHERE product_line IS NOT NULL) v
