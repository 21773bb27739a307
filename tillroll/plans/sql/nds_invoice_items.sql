-- One item per line, numbered from 0 in (invoice, date, batch, line) order.
SELECT CAST(row_number() OVER (ORDER BY invoice_id, date, batch_id, line_no) - 1 AS BIGINT) AS item_id, invoice_id,
    CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_id, CAST(quantity AS BIGINT) AS quantity, CAST(round(CAST(tax_5percent AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS tax_amount,
    CAST(round(CAST(total AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS total, CAST(round(CAST(cogs AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS cogs, CAST(round(CAST(gross_margin_percent AS DECIMAL(18,4)), 2) AS DECIMAL(5,2)) AS gross_margin_percentage,
    CAST(round(CAST(gross_income AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS gross_income
FROM sales_lines
