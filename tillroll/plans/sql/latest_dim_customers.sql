-- Current row of every key of the stored dimension: newest version, then smallest other columns.
SELECT DISTINCT ON (customer_id) customer_id, customer_type, gender, _version
FROM dwh_dim_customers
ORDER BY customer_id, _version DESC, customer_type, gender
