-- Holiday and ordinary days as percentages of all sales.
WITH per_flag AS (
    SELECT is_holiday, coalesce(sum(CAST(total AS DECIMAL(18,4))), 0) AS exact FROM tagged_lines GROUP BY is_holiday
)
SELECT is_holiday, CAST(exact AS DOUBLE) AS total_sales,
    100.0 * CAST(exact AS DOUBLE) / (SELECT CAST(sum(exact) AS DOUBLE) FROM per_flag) AS share_pct
FROM per_flag
