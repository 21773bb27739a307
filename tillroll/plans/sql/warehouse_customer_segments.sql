-- Customer segment figures from the stored warehouse, rerun copies removed.
SELECT customer_type, gender, CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
    coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
    CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
FROM (
    SELECT f.invoice_id, c.customer_type, c.gender, p.product_line, f.total_amount AS total, f.gross_income, f.rating
    FROM (SELECT DISTINCT ON (sale_id, date_id, invoice_id) * FROM dwh_fact_sales ORDER BY sale_id, date_id, invoice_id, loaded_at DESC) f
    LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM dwh_dim_customers ORDER BY customer_id, _version DESC, customer_type, gender) c ON f.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM dwh_dim_products ORDER BY product_id, _version DESC, product_line, price_segment) p ON f.product_id = p.product_id
) s
WHERE customer_type IS NOT NULL AND gender IS NOT NULL
GROUP BY customer_type, gender
