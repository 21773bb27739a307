-- Product margin from the stored warehouse, rerun copies removed.
SELECT product_line, total_sales, gross_income,
    CASE WHEN total_sales <> 0 THEN 100.0 * gross_income / total_sales END AS margin_pct
FROM (
    SELECT product_line, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
        coalesce(CAST(sum(CAST(gross_income AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS gross_income
    FROM (
        SELECT f.invoice_id, c.customer_type, c.gender, p.product_line, f.total_amount AS total, f.gross_income, f.rating
    FROM (SELECT DISTINCT ON (sale_id, date_id, invoice_id) * FROM dwh_fact_sales ORDER BY sale_id, date_id, invoice_id, loaded_at DESC) f
    LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM dwh_dim_customers ORDER BY customer_id, _version DESC, customer_type, gender) c ON f.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM dwh_dim_products ORDER BY product_id, _version DESC, product_line, price_segment) p ON f.product_id = p.product_id
    ) s
    WHERE product_line IS NOT NULL
    GROUP BY product_line
) p
ORDER BY margin_pct DESC NULLS LAST, product_line
