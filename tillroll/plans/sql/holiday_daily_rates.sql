-- Per holiday flag: totals and per-trading-day rates.
SELECT is_holiday, total_sales, transactions, items_sold, avg_rating, days,
    total_sales / days AS sales_per_day, CAST(transactions AS DOUBLE) / days AS transactions_per_day,
    CAST(items_sold AS DOUBLE) / days AS items_per_day
FROM (
    SELECT is_holiday, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
        CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items_sold, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating,
        CAST(count(DISTINCT date) AS BIGINT) AS days
    FROM tagged_lines GROUP BY is_holiday
) t
