-- Lines dated on a holiday.
SELECT CAST(count(*) FILTER (WHERE is_holiday) AS BIGINT) AS holiday_rows FROM tagged_lines
