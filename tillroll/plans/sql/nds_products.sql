-- One row per product line with its unweighted mean unit price, rounded half up to cents.
SELECT CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_id,
    CAST(('0x' || substr(md5(product_line), 1, 15))::UBIGINT AS BIGINT) AS product_line_id,
    CAST(CAST((2 * s + 100 * n) // (200 * n) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS unit_price
FROM (
    SELECT product_line, CAST(sum(CAST(unit_price AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS s,
        CAST(count(unit_price) AS HUGEINT) AS n
    FROM sales_lines WHERE product_line IS NOT NULL GROUP BY product_line
) p
