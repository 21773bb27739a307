-- Calendar dimension over the dates with sales.
SELECT d.date AS date_id, CAST(isodow(d.date) AS INTEGER) AS day_of_week,
    CAST(CASE WHEN isodow(d.date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CAST(month(d.date) AS INTEGER) AS month, CAST(quarter(d.date) AS INTEGER) AS quarter, CAST(year(d.date) AS INTEGER) AS year,
    CAST(CASE WHEN h.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
    coalesce(h.holiday_name, '') AS holiday_name, CAST(1 AS BIGINT) AS _version
FROM (SELECT DISTINCT date FROM sales_lines WHERE date IS NOT NULL) d
LEFT JOIN calendar_lookup h ON strftime(d.date, '%m-%d') = h.month_day
