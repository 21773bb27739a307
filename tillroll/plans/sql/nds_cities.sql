-- One row per distinct city with its integer hash key.
SELECT CAST(('0x' || substr(md5(city), 1, 15))::UBIGINT AS BIGINT) AS city_id, city AS city
FROM (SELECT DISTINCT city FROM sales_lines WHERE city IS NOT NULL) v
