-- Each branch's sales and its percentage of all sales.
WITH per_branch AS (
    SELECT branch, coalesce(sum(CAST(total AS DECIMAL(18,4))), 0) AS exact
    FROM sales_lines WHERE branch IS NOT NULL GROUP BY branch
)
SELECT branch, CAST(exact AS DOUBLE) AS total_sales,
    100.0 * CAST(exact AS DOUBLE) / (SELECT CAST(sum(exact) AS DOUBLE) FROM per_branch) AS share_pct
FROM per_branch
