WITH daily AS (
  SELECT date, is_holiday, holiday_name, sum(total::DECIMAL(18,4)) AS sales
  FROM tagged_lines GROUP BY date, is_holiday, holiday_name
), compared AS (
  SELECT h.date, h.holiday_name, h.sales AS actual, sum(o.sales)::DOUBLE / nullif(count(o.sales), 0) AS expected
  FROM daily h LEFT JOIN daily o
    ON NOT o.is_holiday AND abs(o.date - h.date) IN (7, 14, 21, 28)
  WHERE h.is_holiday GROUP BY h.date, h.holiday_name, h.sales
)
SELECT holiday_name, count(*) AS dates, count(expected) AS compared_dates,
  sum(actual) FILTER (expected IS NOT NULL)::DOUBLE AS actual_sales, sum(expected) AS expected_sales,
  100 * (sum(actual) FILTER (expected IS NOT NULL)::DOUBLE - sum(expected)) / nullif(sum(expected), 0) AS uplift_pct
FROM compared GROUP BY holiday_name
