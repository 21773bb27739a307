-- Lines and late lines per landed file.
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE date < business_day) AS BIGINT) AS late_lines,
    CAST(coalesce(max(business_day - date) FILTER (WHERE date < business_day), 0) AS INTEGER) AS max_late_days
FROM (
    SELECT *, CAST(strptime(regexp_extract(batch_id, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS business_day
    FROM sales_lines
) s
GROUP BY batch_id
