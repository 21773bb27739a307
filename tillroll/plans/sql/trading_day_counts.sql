-- Distinct trading days, holiday and ordinary.
SELECT CAST(count(DISTINCT date) AS BIGINT) AS total_days,
    CAST(count(DISTINCT date) FILTER (WHERE is_holiday) AS BIGINT) AS holiday_days,
    CAST(count(DISTINCT date) FILTER (WHERE NOT is_holiday) AS BIGINT) AS normal_days
FROM tagged_lines
