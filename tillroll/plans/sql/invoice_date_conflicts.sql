-- Invoices whose lines carry more than one date.
SELECT invoice_id, CAST(count(DISTINCT date) AS BIGINT) AS dates, min(date) AS first_date,
    max(date) AS last_date, CAST(count(*) AS BIGINT) AS lines
FROM sales_lines
GROUP BY invoice_id
HAVING count(DISTINCT date) >= 2
