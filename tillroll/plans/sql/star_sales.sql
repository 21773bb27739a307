-- Stored fact rows joined to their current dimension rows.
SELECT f.sale_id, f.loaded_at, f.invoice_id, b.branch_name AS branch, b.city_name AS city, c.customer_type, c.gender,
    p.product_line, f.unit_price, f.quantity, f.tax_amount AS tax_5percent, f.total_amount AS total, f.date_id AS date,
    m.payment_type AS payment, f.cogs, f.gross_margin_percent, f.gross_income, f.rating
FROM dwh_fact_sales f
LEFT JOIN (SELECT DISTINCT ON (branch_id) * FROM dwh_dim_branches ORDER BY branch_id, _version DESC, branch_name, city_id, city_name, region) b ON f.branch_id = b.branch_id
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM dwh_dim_customers ORDER BY customer_id, _version DESC, customer_type, gender) c ON f.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM dwh_dim_products ORDER BY product_id, _version DESC, product_line, price_segment) p ON f.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT ON (payment_id) * FROM dwh_dim_payment_methods ORDER BY payment_id, _version DESC, payment_type) m ON f.payment_id = m.payment_id
