-- Current row of every date of the stored calendar dimension.
SELECT DISTINCT ON (date_id) date_id, day_of_week, is_weekend, month, quarter, year, is_holiday, holiday_name, _version
FROM dwh_dim_time
ORDER BY date_id, _version DESC, day_of_week, is_weekend, month, quarter, year, is_holiday, holiday_name
