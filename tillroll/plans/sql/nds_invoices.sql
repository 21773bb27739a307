-- One header per (invoice, date) from its line with the smallest (batch_id, line_no).
SELECT invoice_id, CAST(('0x' || substr(md5(branch), 1, 15))::UBIGINT AS BIGINT) AS branch_id, CAST(('0x' || substr(md5(customer_type || gender), 1, 15))::UBIGINT AS BIGINT) AS customer_id, date, time,
    CAST(('0x' || substr(md5(payment), 1, 15))::UBIGINT AS BIGINT) AS payment_method_id, CAST(round(CAST(rating AS DECIMAL(18,4)), 1) AS DECIMAL(3,1)) AS rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id, date ORDER BY batch_id, line_no) AS k FROM sales_lines
) s
WHERE k = 1
