-- Row counts of the ten normalised tables.
SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(city), 1, 15))::UBIGINT AS BIGINT) AS city_id, city AS city
    FROM (SELECT DISTINCT city FROM sales_lines WHERE city IS NOT NULL) v
) t
UNION ALL
SELECT 'customer_types' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(customer_type), 1, 15))::UBIGINT AS BIGINT) AS customer_type_id, customer_type AS type_name
    FROM (SELECT DISTINCT customer_type FROM sales_lines WHERE customer_type IS NOT NULL) v
) t
UNION ALL
SELECT 'genders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(gender), 1, 15))::UBIGINT AS BIGINT) AS gender_id, gender AS gender_name
    FROM (SELECT DISTINCT gender FROM sales_lines WHERE gender IS NOT NULL) v
) t
UNION ALL
SELECT 'product_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_line_id, product_line AS line_name
    FROM (SELECT DISTINCT product_line FROM sales_lines WHERE product_line IS NOT NULL) v
) t
UNION ALL
SELECT 'payment_methods' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(payment), 1, 15))::UBIGINT AS BIGINT) AS payment_method_id, payment AS method_name
    FROM (SELECT DISTINCT payment FROM sales_lines WHERE payment IS NOT NULL) v
) t
UNION ALL
SELECT 'branches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(branch), 1, 15))::UBIGINT AS BIGINT) AS branch_id, branch AS branch_name, CAST(('0x' || substr(md5(city), 1, 15))::UBIGINT AS BIGINT) AS city_id
    FROM (SELECT branch, min(city) AS city FROM sales_lines WHERE city IS NOT NULL GROUP BY branch) b
) t
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(customer_type || gender), 1, 15))::UBIGINT AS BIGINT) AS customer_id, CAST(('0x' || substr(md5(customer_type), 1, 15))::UBIGINT AS BIGINT) AS customer_type_id, CAST(('0x' || substr(md5(gender), 1, 15))::UBIGINT AS BIGINT) AS gender_id
    FROM (SELECT DISTINCT customer_type, gender FROM sales_lines WHERE customer_type IS NOT NULL AND gender IS NOT NULL) s
) t
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_id,
        CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_line_id,
        CAST(CAST((2 * s + 100 * n) // (200 * n) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS unit_price
    FROM (
        SELECT product_line, CAST(sum(CAST(unit_price AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS s,
            CAST(count(unit_price) AS HUGEINT) AS n
        FROM sales_lines WHERE product_line IS NOT NULL GROUP BY product_line
    ) p
) t
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT invoice_id, CAST(('0x' || substr(md5(branch), 1, 15))::UBIGINT AS BIGINT) AS branch_id, CAST(('0x' || substr(md5(customer_type || gender), 1, 15))::UBIGINT AS BIGINT) AS customer_id, date, time,
        CAST(('0x' || substr(md5(payment), 1, 15))::UBIGINT AS BIGINT) AS payment_method_id, CAST(round(CAST(rating AS DECIMAL(18,4)), 1) AS DECIMAL(3,1)) AS rating
    FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id, date ORDER BY batch_id, line_no) AS k FROM sales_lines
    ) s
    WHERE k = 1
) t
UNION ALL
SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(row_number() OVER (ORDER BY invoice_id, date, batch_id, line_no) - 1 AS BIGINT) AS item_id, invoice_id,
        CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_id, CAST(quantity AS BIGINT) AS quantity, CAST(round(CAST(tax_5percent AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS tax_amount,
        CAST(round(CAST(total AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS total, CAST(round(CAST(cogs AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS cogs, CAST(round(CAST(gross_margin_percent AS DECIMAL(18,4)), 2) AS DECIMAL(5,2)) AS gross_margin_percentage,
        CAST(round(CAST(gross_income AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS gross_income
    FROM sales_lines
) t
