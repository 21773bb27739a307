-- Exact sales per year and month of the stored fact, rerun copies removed.
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_sales,
    CAST(count(DISTINCT invoice_id) AS BIGINT) AS transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT ON (sale_id, date_id, invoice_id) * FROM dwh_fact_sales ORDER BY sale_id, date_id, invoice_id, loaded_at DESC) f
GROUP BY 1, 2
