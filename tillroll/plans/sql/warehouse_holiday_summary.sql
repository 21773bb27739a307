-- Exact sales on holidays versus other days from the stored warehouse.
SELECT t.is_holiday, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_sales,
    CAST(count(DISTINCT f.invoice_id) AS BIGINT) AS transactions, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT ON (sale_id, date_id, invoice_id) * FROM dwh_fact_sales ORDER BY sale_id, date_id, invoice_id, loaded_at DESC) f
LEFT JOIN (
    SELECT DISTINCT ON (date_id) * FROM dwh_dim_time
    ORDER BY date_id, _version DESC, day_of_week, is_weekend, month, quarter, year, is_holiday, holiday_name
) t ON f.date_id = t.date_id
GROUP BY t.is_holiday
