-- Box statistics of line totals per customer type and gender.
WITH rows_ AS (
    SELECT customer_type, gender, total FROM sales_lines WHERE total IS NOT NULL AND customer_type IS NOT NULL AND gender IS NOT NULL
),
q AS (
    SELECT customer_type, gender, CAST(count(*) AS BIGINT) AS n, quantile_cont(total, 0.25) AS q1,
        quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3
    FROM rows_ GROUP BY customer_type, gender
),
f AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q
)
SELECT q.customer_type, q.gender, q.n, q.q1, q.median, q.q3,
    least(min(r.total) FILTER (WHERE r.total >= q.lo_fence), q.q1) AS whisker_low,
    greatest(max(r.total) FILTER (WHERE r.total <= q.hi_fence), q.q3) AS whisker_high,
    CAST(count(*) FILTER (WHERE r.total < q.lo_fence OR r.total > q.hi_fence) AS BIGINT) AS outliers
FROM rows_ r JOIN f q ON r.customer_type IS NOT DISTINCT FROM q.customer_type AND r.gender IS NOT DISTINCT FROM q.gender
GROUP BY q.customer_type, q.gender, q.n, q.q1, q.median, q.q3
