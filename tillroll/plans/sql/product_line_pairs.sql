-- Product lines that share invoices: counts, shares and lift.
WITH held AS (SELECT DISTINCT invoice_id, product_line FROM sales_lines),
    singles AS (SELECT product_line, count(*) AS n FROM held GROUP BY product_line),
    total AS (SELECT count(DISTINCT invoice_id) AS n FROM held),
    pairs AS (
        SELECT a.product_line AS line_a, b.product_line AS line_b, count(*) AS invoices
        FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.product_line < b.product_line
        GROUP BY 1, 2
    )
SELECT line_a, line_b, invoices, 100.0::DOUBLE * invoices / total.n AS support_pct, 100.0::DOUBLE * invoices / a.n AS a_to_b_pct,
    100.0::DOUBLE * invoices / b.n AS b_to_a_pct, invoices::DOUBLE * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN singles a ON a.product_line = line_a JOIN singles b ON b.product_line = line_b CROSS JOIN total
