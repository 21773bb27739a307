-- Current row of every key of the stored dimension: newest version, then smallest other columns.
SELECT DISTINCT ON (payment_id) payment_id, payment_type, _version
FROM dwh_dim_payment_methods
ORDER BY payment_id, _version DESC, payment_type
