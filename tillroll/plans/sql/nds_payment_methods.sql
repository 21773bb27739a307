-- One row per distinct payment with its integer hash key.
SELECT CAST(('0x' || substr(md5(payment), 1, 15))::UBIGINT AS BIGINT) AS payment_method_id, payment AS method_name
FROM (SELECT DISTINCT payment FROM sales_lines WHERE payment IS NOT NULL) v
