-- Product dimension with the price segment of each line's first sale.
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
