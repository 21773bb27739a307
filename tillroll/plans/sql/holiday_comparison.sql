-- Mean line total, quantity and rating per holiday name.
SELECT holiday_name, CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) / count(total) AS avg_total, avg(quantity) AS avg_quantity, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
FROM tagged_lines
WHERE is_holiday
GROUP BY holiday_name
ORDER BY avg_total DESC NULLS LAST, holiday_name
