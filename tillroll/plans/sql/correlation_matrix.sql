-- Pearson correlation of every ordered pair of numeric columns and time features.
WITH features AS (
    SELECT CAST(unit_price AS DOUBLE) AS unit_price, CAST(quantity AS DOUBLE) AS quantity,
        tax_5percent, total, cogs, gross_margin_percent, gross_income, rating,
        CAST(month(date) AS DOUBLE) AS month, CAST(isodow(date) - 1 AS DOUBLE) AS weekday,
        CAST(CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') THEN hour(try_strptime(time, '%H:%M')) END AS DOUBLE) AS hour
    FROM sales_lines
)
SELECT 'unit_price' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(unit_price, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(quantity, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(tax_5percent, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(total, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(cogs, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(gross_margin_percent, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(gross_income, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(rating, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(month, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(weekday, unit_price) END AS r FROM features
UNION ALL
SELECT 'unit_price' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE unit_price IS NOT NULL) >= 2 AND var_pop(unit_price) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE unit_price IS NOT NULL) > 0 THEN corr(hour, unit_price) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(unit_price, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(quantity, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(tax_5percent, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(total, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(cogs, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(gross_margin_percent, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(gross_income, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(rating, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(month, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(weekday, quantity) END AS r FROM features
UNION ALL
SELECT 'quantity' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE quantity IS NOT NULL) >= 2 AND var_pop(quantity) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE quantity IS NOT NULL) > 0 THEN corr(hour, quantity) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(unit_price, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(quantity, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(tax_5percent, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(total, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(cogs, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(gross_margin_percent, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(gross_income, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(rating, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(month, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(weekday, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'tax_5percent' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE tax_5percent IS NOT NULL) >= 2 AND var_pop(tax_5percent) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE tax_5percent IS NOT NULL) > 0 THEN corr(hour, tax_5percent) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(unit_price, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(quantity, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(tax_5percent, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(total, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(cogs, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(gross_margin_percent, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(gross_income, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(rating, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(month, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(weekday, total) END AS r FROM features
UNION ALL
SELECT 'total' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE total IS NOT NULL) >= 2 AND var_pop(total) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE total IS NOT NULL) > 0 THEN corr(hour, total) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(unit_price, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(quantity, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(tax_5percent, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(total, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(cogs, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(gross_margin_percent, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(gross_income, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(rating, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(month, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(weekday, cogs) END AS r FROM features
UNION ALL
SELECT 'cogs' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE cogs IS NOT NULL) >= 2 AND var_pop(cogs) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE cogs IS NOT NULL) > 0 THEN corr(hour, cogs) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(unit_price, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(quantity, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(tax_5percent, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(total, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(cogs, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(gross_margin_percent, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(gross_income, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(rating, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(month, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(weekday, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_margin_percent' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE gross_margin_percent IS NOT NULL) >= 2 AND var_pop(gross_margin_percent) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 THEN corr(hour, gross_margin_percent) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(unit_price, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(quantity, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(tax_5percent, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(total, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(cogs, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(gross_margin_percent, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(gross_income, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(rating, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(month, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(weekday, gross_income) END AS r FROM features
UNION ALL
SELECT 'gross_income' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE gross_income IS NOT NULL) >= 2 AND var_pop(gross_income) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE gross_income IS NOT NULL) > 0 THEN corr(hour, gross_income) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(unit_price, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(quantity, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(tax_5percent, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(total, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(cogs, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(gross_margin_percent, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(gross_income, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(rating, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(month, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(weekday, rating) END AS r FROM features
UNION ALL
SELECT 'rating' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE rating IS NOT NULL) >= 2 AND var_pop(rating) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE rating IS NOT NULL) > 0 THEN corr(hour, rating) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(unit_price, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(quantity, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(tax_5percent, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(total, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(cogs, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(gross_margin_percent, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(gross_income, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(rating, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(month, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(weekday, month) END AS r FROM features
UNION ALL
SELECT 'month' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE month IS NOT NULL) >= 2 AND var_pop(month) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE month IS NOT NULL) > 0 THEN corr(hour, month) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(unit_price, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(quantity, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(tax_5percent, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(total, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(cogs, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(gross_margin_percent, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(gross_income, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(rating, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(month, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(weekday, weekday) END AS r FROM features
UNION ALL
SELECT 'weekday' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE weekday IS NOT NULL) >= 2 AND var_pop(weekday) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE weekday IS NOT NULL) > 0 THEN corr(hour, weekday) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'unit_price' AS col_b, CASE WHEN count(unit_price) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE unit_price IS NOT NULL) > 0 AND var_pop(unit_price) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(unit_price, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'quantity' AS col_b, CASE WHEN count(quantity) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE quantity IS NOT NULL) > 0 AND var_pop(quantity) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(quantity, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'tax_5percent' AS col_b, CASE WHEN count(tax_5percent) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE tax_5percent IS NOT NULL) > 0 AND var_pop(tax_5percent) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(tax_5percent, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'total' AS col_b, CASE WHEN count(total) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE total IS NOT NULL) > 0 AND var_pop(total) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(total, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'cogs' AS col_b, CASE WHEN count(cogs) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE cogs IS NOT NULL) > 0 AND var_pop(cogs) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(cogs, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'gross_margin_percent' AS col_b, CASE WHEN count(gross_margin_percent) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE gross_margin_percent IS NOT NULL) > 0 AND var_pop(gross_margin_percent) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(gross_margin_percent, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'gross_income' AS col_b, CASE WHEN count(gross_income) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE gross_income IS NOT NULL) > 0 AND var_pop(gross_income) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(gross_income, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'rating' AS col_b, CASE WHEN count(rating) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE rating IS NOT NULL) > 0 AND var_pop(rating) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(rating, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'month' AS col_b, CASE WHEN count(month) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE month IS NOT NULL) > 0 AND var_pop(month) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(month, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'weekday' AS col_b, CASE WHEN count(weekday) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE weekday IS NOT NULL) > 0 AND var_pop(weekday) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(weekday, hour) END AS r FROM features
UNION ALL
SELECT 'hour' AS col_a, 'hour' AS col_b, CASE WHEN count(hour) FILTER (WHERE hour IS NOT NULL) >= 2 AND var_pop(hour) FILTER (WHERE hour IS NOT NULL) > 0 AND var_pop(hour) FILTER (WHERE hour IS NOT NULL) > 0 THEN corr(hour, hour) END AS r FROM features
