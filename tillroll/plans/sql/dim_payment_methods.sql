-- Payment method dimension.
SELECT md5(payment) AS payment_id, payment AS payment_type, CAST(1 AS BIGINT) AS _version
FROM (SELECT DISTINCT payment FROM sales_lines WHERE payment IS NOT NULL) p
