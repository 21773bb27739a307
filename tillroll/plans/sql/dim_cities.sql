-- City dimension with MD5 keys.
SELECT md5(city) AS city_id, city AS city_name, '' AS timezone, CAST(1 AS BIGINT) AS _version
FROM (SELECT DISTINCT city FROM sales_lines WHERE city IS NOT NULL) c
