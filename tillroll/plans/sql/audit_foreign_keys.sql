-- Child rows whose key has no parent row of any version.
SELECT 'dwh_fact_sales' AS child, 'dwh_dim_branches' AS parent, 'branch_id' AS column_name,
    CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT branch_id) AS BIGINT) AS orphan_keys
FROM dwh_fact_sales WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM dwh_dim_branches WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'dwh_fact_sales' AS child, 'dwh_dim_customers' AS parent, 'customer_id' AS column_name,
    CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_keys
FROM dwh_fact_sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dwh_dim_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'dwh_fact_sales' AS child, 'dwh_dim_products' AS parent, 'product_id' AS column_name,
    CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS orphan_keys
FROM dwh_fact_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dwh_dim_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'dwh_fact_sales' AS child, 'dwh_dim_payment_methods' AS parent, 'payment_id' AS column_name,
    CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT payment_id) AS BIGINT) AS orphan_keys
FROM dwh_fact_sales WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM dwh_dim_payment_methods WHERE payment_id IS NOT NULL)
UNION ALL
SELECT 'dwh_fact_sales' AS child, 'dwh_dim_time' AS parent, 'date_id' AS column_name,
    CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT date_id) AS BIGINT) AS orphan_keys
FROM dwh_fact_sales WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dwh_dim_time WHERE date_id IS NOT NULL)
UNION ALL
SELECT 'dwh_dim_branches' AS child, 'dwh_dim_cities' AS parent, 'city_id' AS column_name,
    CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT city_id) AS BIGINT) AS orphan_keys
FROM dwh_dim_branches WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dwh_dim_cities WHERE city_id IS NOT NULL)
