-- Loadable lines of the feed, typed, under the raw table's columns.
SELECT batch_id, line_no, invoice_id, branch, city, customer_type, gender, product_line,
    unit_price, quantity, tax_5percent, total, date, time, payment, cogs,
    gross_margin_percent, gross_income, rating
FROM feed_lines
WHERE reject_reason IS NULL
