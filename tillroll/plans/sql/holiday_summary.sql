-- Sales on holidays versus other days.
SELECT is_holiday, coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales, CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) / count(total) AS avg_transaction,
    CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating
FROM tagged_lines
GROUP BY is_holiday
