-- Nulls in the required columns of the stored star schema.
SELECT 'dwh_dim_cities' AS table_name, 'city_id' AS column_name, CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_cities
UNION ALL
SELECT 'dwh_dim_cities' AS table_name, 'city_name' AS column_name, CAST(count(*) FILTER (WHERE city_name IS NULL) AS BIGINT) AS nulls FROM dwh_dim_cities
UNION ALL
SELECT 'dwh_dim_cities' AS table_name, 'timezone' AS column_name, CAST(count(*) FILTER (WHERE timezone IS NULL) AS BIGINT) AS nulls FROM dwh_dim_cities
UNION ALL
SELECT 'dwh_dim_cities' AS table_name, '_version' AS column_name, CAST(count(*) FILTER (WHERE _version IS NULL) AS BIGINT) AS nulls FROM dwh_dim_cities
UNION ALL
SELECT 'dwh_dim_branches' AS table_name, 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_branches
UNION ALL
SELECT 'dwh_dim_branches' AS table_name, 'branch_name' AS column_name, CAST(count(*) FILTER (WHERE branch_name IS NULL) AS BIGINT) AS nulls FROM dwh_dim_branches
UNION ALL
SELECT 'dwh_dim_branches' AS table_name, 'city_id' AS column_name, CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_branches
UNION ALL
SELECT 'dwh_dim_branches' AS table_name, 'city_name' AS column_name, CAST(count(*) FILTER (WHERE city_name IS NULL) AS BIGINT) AS nulls FROM dwh_dim_branches
UNION ALL
SELECT 'dwh_dim_branches' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS nulls FROM dwh_dim_branches
UNION ALL
SELECT 'dwh_dim_branches' AS table_name, '_version' AS column_name, CAST(count(*) FILTER (WHERE _version IS NULL) AS BIGINT) AS nulls FROM dwh_dim_branches
UNION ALL
SELECT 'dwh_dim_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_customers
UNION ALL
SELECT 'dwh_dim_customers' AS table_name, 'customer_type' AS column_name, CAST(count(*) FILTER (WHERE customer_type IS NULL) AS BIGINT) AS nulls FROM dwh_dim_customers
UNION ALL
SELECT 'dwh_dim_customers' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS nulls FROM dwh_dim_customers
UNION ALL
SELECT 'dwh_dim_customers' AS table_name, '_version' AS column_name, CAST(count(*) FILTER (WHERE _version IS NULL) AS BIGINT) AS nulls FROM dwh_dim_customers
UNION ALL
SELECT 'dwh_dim_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_products
UNION ALL
SELECT 'dwh_dim_products' AS table_name, 'product_line' AS column_name, CAST(count(*) FILTER (WHERE product_line IS NULL) AS BIGINT) AS nulls FROM dwh_dim_products
UNION ALL
SELECT 'dwh_dim_products' AS table_name, 'price_segment' AS column_name, CAST(count(*) FILTER (WHERE price_segment IS NULL) AS BIGINT) AS nulls FROM dwh_dim_products
UNION ALL
SELECT 'dwh_dim_products' AS table_name, '_version' AS column_name, CAST(count(*) FILTER (WHERE _version IS NULL) AS BIGINT) AS nulls FROM dwh_dim_products
UNION ALL
SELECT 'dwh_dim_payment_methods' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_payment_methods
UNION ALL
SELECT 'dwh_dim_payment_methods' AS table_name, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS nulls FROM dwh_dim_payment_methods
UNION ALL
SELECT 'dwh_dim_payment_methods' AS table_name, '_version' AS column_name, CAST(count(*) FILTER (WHERE _version IS NULL) AS BIGINT) AS nulls FROM dwh_dim_payment_methods
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'date_id' AS column_name, CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'day_of_week' AS column_name, CAST(count(*) FILTER (WHERE day_of_week IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'is_weekend' AS column_name, CAST(count(*) FILTER (WHERE is_weekend IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'month' AS column_name, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'quarter' AS column_name, CAST(count(*) FILTER (WHERE quarter IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'is_holiday' AS column_name, CAST(count(*) FILTER (WHERE is_holiday IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, 'holiday_name' AS column_name, CAST(count(*) FILTER (WHERE holiday_name IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_dim_time' AS table_name, '_version' AS column_name, CAST(count(*) FILTER (WHERE _version IS NULL) AS BIGINT) AS nulls FROM dwh_dim_time
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'sale_id' AS column_name, CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'date_id' AS column_name, CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'invoice_id' AS column_name, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'tax_amount' AS column_name, CAST(count(*) FILTER (WHERE tax_amount IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'cogs' AS column_name, CAST(count(*) FILTER (WHERE cogs IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
UNION ALL
SELECT 'dwh_fact_sales' AS table_name, 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS nulls FROM dwh_fact_sales
