-- Loadable lines flagged by a holiday on the same month and day, any year.
SELECT s.*, h.holiday_name IS NOT NULL AS is_holiday, h.holiday_name
FROM sales_lines s
LEFT JOIN calendar_lookup h ON strftime(s.date, '%m-%d') = h.month_day
