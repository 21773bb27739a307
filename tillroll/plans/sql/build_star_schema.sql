-- Row counts of the six dimensions and the fact.
SELECT 'dim_time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT d.date AS date_id, CAST(isodow(d.date) AS INTEGER) AS day_of_week,
        CAST(CASE WHEN isodow(d.date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        CAST(month(d.date) AS INTEGER) AS month, CAST(quarter(d.date) AS INTEGER) AS quarter, CAST(year(d.date) AS INTEGER) AS year,
        CAST(CASE WHEN h.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
        coalesce(h.holiday_name, '') AS holiday_name, CAST(1 AS BIGINT) AS _version
    FROM (SELECT DISTINCT date FROM sales_lines WHERE date IS NOT NULL) d
    LEFT JOIN calendar_lookup h ON strftime(d.date, '%m-%d') = h.month_day
) t
UNION ALL
SELECT 'dim_cities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT md5(city) AS city_id, city AS city_name, '' AS timezone, CAST(1 AS BIGINT) AS _version
    FROM (SELECT DISTINCT city FROM sales_lines WHERE city IS NOT NULL) c
) t
UNION ALL
SELECT 'dim_branches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT md5(branch) AS branch_id, branch AS branch_name, md5(city) AS city_id, city AS city_name, '' AS region,
        CAST(1 AS BIGINT) AS _version
    FROM (SELECT branch, min(city) AS city FROM sales_lines WHERE city IS NOT NULL GROUP BY branch) b
) t
UNION ALL
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT md5(customer_type || gender) AS customer_id, customer_type, gender, CAST(1 AS BIGINT) AS _version
    FROM (SELECT DISTINCT customer_type, gender FROM sales_lines WHERE customer_type IS NOT NULL AND gender IS NOT NULL) s
) t
UNION ALL
SELECT 'dim_products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    WITH b AS (SELECT min(unit_price) AS lo, max(unit_price) AS hi FROM sales_lines),
    first_price AS (
        SELECT product_line, arg_min(unit_price, (invoice_id, date, unit_price)) AS p
        FROM sales_lines GROUP BY product_line
    )
    SELECT md5(product_line) AS product_id, product_line,
        CASE WHEN p IS NULL OR lo = hi THEN 'medium'
             WHEN p <= lo + (hi - lo) / 3 THEN 'low'
             WHEN p <= lo + 2 * ((hi - lo) / 3) THEN 'medium'
             ELSE 'high' END AS price_segment,
        CAST(1 AS BIGINT) AS _version
    FROM first_price CROSS JOIN b
) t
UNION ALL
SELECT 'dim_payment_methods' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT md5(payment) AS payment_id, payment AS payment_type, CAST(1 AS BIGINT) AS _version
    FROM (SELECT DISTINCT payment FROM sales_lines WHERE payment IS NOT NULL) p
) t
UNION ALL
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT * FROM sales_lines
) t
