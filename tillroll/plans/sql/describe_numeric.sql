-- Count, mean, sample std, min, quartiles and max of each numeric column.
SELECT 'unit_price' AS column_name, CAST(count(unit_price) AS BIGINT) AS count,
    avg(CAST(unit_price AS DOUBLE)) AS mean,
    CASE WHEN count(unit_price) >= 2 THEN stddev_samp(unit_price) END AS std, CAST(min(unit_price) AS DOUBLE) AS min,
    quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS q75, CAST(max(unit_price) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'quantity' AS column_name, CAST(count(quantity) AS BIGINT) AS count,
    avg(CAST(quantity AS DOUBLE)) AS mean,
    CASE WHEN count(quantity) >= 2 THEN stddev_samp(quantity) END AS std, CAST(min(quantity) AS DOUBLE) AS min,
    quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q75, CAST(max(quantity) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'tax_5percent' AS column_name, CAST(count(tax_5percent) AS BIGINT) AS count,
    avg(CAST(tax_5percent AS DOUBLE)) AS mean,
    CASE WHEN count(tax_5percent) >= 2 THEN stddev_samp(tax_5percent) END AS std, CAST(min(tax_5percent) AS DOUBLE) AS min,
    quantile_cont(CAST(tax_5percent AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(tax_5percent AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(tax_5percent AS DOUBLE), 0.75) AS q75, CAST(max(tax_5percent) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'total' AS column_name, CAST(count(total) AS BIGINT) AS count,
    avg(CAST(total AS DOUBLE)) AS mean,
    CASE WHEN count(total) >= 2 THEN stddev_samp(total) END AS std, CAST(min(total) AS DOUBLE) AS min,
    quantile_cont(CAST(total AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(total AS DOUBLE), 0.75) AS q75, CAST(max(total) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'cogs' AS column_name, CAST(count(cogs) AS BIGINT) AS count,
    avg(CAST(cogs AS DOUBLE)) AS mean,
    CASE WHEN count(cogs) >= 2 THEN stddev_samp(cogs) END AS std, CAST(min(cogs) AS DOUBLE) AS min,
    quantile_cont(CAST(cogs AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(cogs AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(cogs AS DOUBLE), 0.75) AS q75, CAST(max(cogs) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'gross_margin_percent' AS column_name, CAST(count(gross_margin_percent) AS BIGINT) AS count,
    avg(CAST(gross_margin_percent AS DOUBLE)) AS mean,
    CASE WHEN count(gross_margin_percent) >= 2 THEN stddev_samp(gross_margin_percent) END AS std, CAST(min(gross_margin_percent) AS DOUBLE) AS min,
    quantile_cont(CAST(gross_margin_percent AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(gross_margin_percent AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(gross_margin_percent AS DOUBLE), 0.75) AS q75, CAST(max(gross_margin_percent) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'gross_income' AS column_name, CAST(count(gross_income) AS BIGINT) AS count,
    avg(CAST(gross_income AS DOUBLE)) AS mean,
    CASE WHEN count(gross_income) >= 2 THEN stddev_samp(gross_income) END AS std, CAST(min(gross_income) AS DOUBLE) AS min,
    quantile_cont(CAST(gross_income AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(gross_income AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(gross_income AS DOUBLE), 0.75) AS q75, CAST(max(gross_income) AS DOUBLE) AS max
FROM sales_lines
UNION ALL
SELECT 'rating' AS column_name, CAST(count(rating) AS BIGINT) AS count,
    avg(CAST(rating AS DOUBLE)) AS mean,
    CASE WHEN count(rating) >= 2 THEN stddev_samp(rating) END AS std, CAST(min(rating) AS DOUBLE) AS min,
    quantile_cont(CAST(rating AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(rating AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(rating AS DOUBLE), 0.75) AS q75, CAST(max(rating) AS DOUBLE) AS max
FROM sales_lines
