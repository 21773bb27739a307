-- Current row of every key of the stored dimension: newest version, then smallest other columns.
SELECT DISTINCT ON (product_id) product_id, product_line, price_segment, _version
FROM dwh_dim_products
ORDER BY product_id, _version DESC, product_line, price_segment
