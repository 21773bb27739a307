-- Box statistics of line totals on holidays versus other days.
WITH rows_ AS (
    SELECT is_holiday, total FROM tagged_lines WHERE total IS NOT NULL 
),
q AS (
    SELECT is_holiday, CAST(count(*) AS BIGINT) AS n, quantile_cont(total, 0.25) AS q1,
        quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3
    FROM rows_ GROUP BY is_holiday
),
f AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q
)
SELECT q.is_holiday, q.n, q.q1, q.median, q.q3,
    least(min(r.total) FILTER (WHERE r.total >= q.lo_fence), q.q1) AS whisker_low,
    greatest(max(r.total) FILTER (WHERE r.total <= q.hi_fence), q.q3) AS whisker_high,
    CAST(count(*) FILTER (WHERE r.total < q.lo_fence OR r.total > q.hi_fence) AS BIGINT) AS outliers
FROM rows_ r JOIN f q ON r.is_holiday IS NOT DISTINCT FROM q.is_holiday
GROUP BY q.is_holiday, q.n, q.q1, q.median, q.q3
