-- One stored fact row per (sale_id, date_id, invoice_id): the latest load.
SELECT DISTINCT ON (sale_id, date_id, invoice_id) sale_id, date_id, invoice_id, branch_id, customer_id, product_id, payment_id, quantity, unit_price, tax_amount, total_amount, cogs, gross_margin_percent, gross_income, rating, loaded_at
FROM dwh_fact_sales
ORDER BY sale_id, date_id, invoice_id, loaded_at DESC
