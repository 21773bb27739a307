-- Distinct holiday dates with sales.
SELECT DISTINCT date, holiday_name FROM tagged_lines WHERE is_holiday ORDER BY date
