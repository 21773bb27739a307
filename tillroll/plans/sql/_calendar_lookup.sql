-- One holiday name per month-day of the saved calendar; the last row in the file wins.
SELECT strftime(CAST(date AS DATE), '%m-%d') AS month_day, arg_max(name, ord) AS holiday_name
FROM holiday_calendar
GROUP BY 1
