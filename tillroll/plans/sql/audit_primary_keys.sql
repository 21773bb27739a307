-- Null and repeated key values of every stored star table.
SELECT 'dwh_dim_cities' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_dim_cities WHERE city_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_dim_cities WHERE city_id IS NOT NULL GROUP BY city_id) g
UNION ALL
SELECT 'dwh_dim_branches' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_dim_branches WHERE branch_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_dim_branches WHERE branch_id IS NOT NULL GROUP BY branch_id) g
UNION ALL
SELECT 'dwh_dim_customers' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_dim_customers WHERE customer_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) g
UNION ALL
SELECT 'dwh_dim_products' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_dim_products WHERE product_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_dim_products WHERE product_id IS NOT NULL GROUP BY product_id) g
UNION ALL
SELECT 'dwh_dim_payment_methods' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_dim_payment_methods WHERE payment_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_dim_payment_methods WHERE payment_id IS NOT NULL GROUP BY payment_id) g
UNION ALL
SELECT 'dwh_dim_time' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_dim_time WHERE date_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_dim_time WHERE date_id IS NOT NULL GROUP BY date_id) g
UNION ALL
SELECT 'dwh_fact_sales' AS table_name,
    (SELECT CAST(count(*) AS BIGINT) FROM dwh_fact_sales WHERE sale_id IS NULL OR date_id IS NULL OR invoice_id IS NULL) AS null_keys,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM dwh_fact_sales WHERE sale_id IS NOT NULL AND date_id IS NOT NULL AND invoice_id IS NOT NULL GROUP BY sale_id, date_id, invoice_id) g
