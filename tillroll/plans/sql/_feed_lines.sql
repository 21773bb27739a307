-- Counted lines of the landed sales feed with their first reject reason: the latest
-- delivery of each file, rows landed twice counted once, cells stripped of surrounding
-- white space (empty or NA is missing), text kept exactly, numbers and dates parsed.
WITH latest AS (
    SELECT batch_id, max(received_at) AS received_at
    FROM sales_feed
    GROUP BY batch_id
),
counted AS (
    SELECT DISTINCT f.batch_id, f.received_at, f.line_no, f.invoice_id, f.branch, f.city,
        f.customer_type, f.gender, f.product_line, f.unit_price, f.quantity, f.tax_5percent,
        f.total, f.date, f.time, f.payment, f.cogs, f.gross_margin_percent, f.gross_income,
        f.rating
    FROM sales_feed f
    JOIN latest l ON f.batch_id = l.batch_id AND f.received_at = l.received_at
),
cells AS (
    SELECT batch_id, received_at, line_no,
        CASE WHEN trim(invoice_id, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE invoice_id END AS invoice_id,
        CASE WHEN trim(branch, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE branch END AS branch,
        CASE WHEN trim(city, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE city END AS city,
        CASE WHEN trim(customer_type, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE customer_type END AS customer_type,
        CASE WHEN trim(gender, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE gender END AS gender,
        CASE WHEN trim(product_line, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE product_line END AS product_line,
        CASE WHEN trim(time, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE time END AS time,
        CASE WHEN trim(payment, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA') THEN NULL ELSE payment END AS payment,
        nullif(nullif(trim(unit_price, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS unit_price_t,
        nullif(nullif(trim(quantity, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS quantity_t,
        nullif(nullif(trim(tax_5percent, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS tax_t,
        nullif(nullif(trim(total, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS total_t,
        nullif(nullif(trim(date, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS date_t,
        nullif(nullif(trim(cogs, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS cogs_t,
        nullif(nullif(trim(gross_margin_percent, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS gmp_t,
        nullif(nullif(trim(gross_income, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS gi_t,
        nullif(nullif(trim(rating, ' ' || chr(9) || chr(13) || chr(10)), ''), 'NA') AS rating_t
    FROM counted
),
typed AS (
    SELECT batch_id, received_at, line_no, invoice_id, branch, city, customer_type, gender, product_line,
        CASE WHEN regexp_full_match(unit_price_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(unit_price_t AS DOUBLE) END AS unit_price,
        CASE WHEN regexp_full_match(quantity_t, '[+-]?[0-9]+') THEN TRY_CAST(quantity_t AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(tax_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(tax_t AS DOUBLE) END AS tax_5percent,
        CASE WHEN regexp_full_match(total_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(total_t AS DOUBLE) END AS total,
        CASE WHEN regexp_full_match(date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_t, '%m/%d/%Y') AS DATE) END AS date,
        time, payment,
        CASE WHEN regexp_full_match(cogs_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(cogs_t AS DOUBLE) END AS cogs,
        CASE WHEN regexp_full_match(gmp_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(gmp_t AS DOUBLE) END AS gross_margin_percent,
        CASE WHEN regexp_full_match(gi_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(gi_t AS DOUBLE) END AS gross_income,
        CASE WHEN regexp_full_match(rating_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(rating_t AS DOUBLE) END AS rating,
        rating_t IS NOT NULL AS has_rating
    FROM cells
),
judged AS (
    SELECT *,
        CASE
            WHEN invoice_id IS NULL OR branch IS NULL OR city IS NULL OR product_line IS NULL OR payment IS NULL THEN 'missing_field'
            WHEN date IS NULL THEN 'bad_date'
            WHEN quantity IS NULL OR unit_price IS NULL OR tax_5percent IS NULL OR total IS NULL
                 OR cogs IS NULL OR gross_margin_percent IS NULL OR gross_income IS NULL THEN 'bad_number'
            WHEN has_rating AND rating IS NULL THEN 'bad_rating'
        END AS reject_reason
    FROM typed
)
SELECT * EXCLUDE (has_rating) FROM judged
