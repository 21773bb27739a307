-- Headline figures over all loadable lines.
SELECT coalesce(CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS total_sales,
    CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions,
    CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / count(rating) AS avg_rating,
    CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) / count(total) AS avg_transaction,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM sales_lines
