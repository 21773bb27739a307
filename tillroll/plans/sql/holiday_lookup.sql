-- One holiday name per month-day; the last calendar row wins.
SELECT month_day, holiday_name FROM calendar_lookup
